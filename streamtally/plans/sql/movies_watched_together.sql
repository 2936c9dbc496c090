-- For each title the ten others with the largest share of common viewers.
WITH views AS (
  SELECT DISTINCT movie_name, token_md5 FROM metric_rows
  WHERE metric = 'ovod' AND movie_name NOT IN ('', 'null') AND token_md5 NOT IN ('', 'null')),
viewers AS (SELECT movie_name, count(*) AS n FROM views GROUP BY ALL),
pairs AS (
  SELECT a.movie_name, b.movie_name AS related_movie, count(*) AS common_viewers
  FROM views a JOIN views b ON a.token_md5 = b.token_md5 AND a.movie_name <> b.movie_name GROUP BY ALL HAVING count(*) >= 2),
scored AS (
  SELECT p.*, common_viewers / (v.n + w.n - common_viewers) AS similarity
  FROM pairs p JOIN viewers v ON v.movie_name = p.movie_name JOIN viewers w ON w.movie_name = p.related_movie)
SELECT movie_name, (row_number() OVER (PARTITION BY movie_name ORDER BY similarity DESC, common_viewers DESC, related_movie))::INT AS position,
  related_movie, common_viewers, similarity
FROM scored QUALIFY position <= 10
