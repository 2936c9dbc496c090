-- Viewers per title and minute of film, a viewer having reached every minute up to the latest one requested.
WITH log AS (
  SELECT DISTINCT topic_partition, msg_offset, ts,
    nullif(json_extract_string(value, '$.movie_segment'), 'null') AS movie_segment,
    nullif(json_extract_string(value, '$.token_md5'), 'NULL') AS token_md5,
    nullif(json_extract_string(value, '$.movie_name'), 'NULL') AS movie_name
  FROM enriched_messages
  WHERE value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'),
numbered AS (
  SELECT movie_name, token_md5, TRY_CAST(nullif(regexp_extract(movie_segment, 'seg-(0{0,8}[1-9][0-9]{0,8})-v1-a1\.ts', 1), '') AS BIGINT) AS n
  FROM log WHERE token_md5 IS NOT NULL AND token_md5 <> 'null' AND movie_name IS NOT NULL AND movie_name <> 'null'),
minutes AS (SELECT movie_name, token_md5, (n - 1) // 10 AS minute FROM numbered WHERE n IS NOT NULL),
reached AS (SELECT movie_name, token_md5, max(minute) AS last FROM minutes GROUP BY ALL),
sizes AS (SELECT movie_name, count(*) AS viewers FROM reached GROUP BY ALL)
SELECT m.movie_name, m.minute, count(*) AS viewers, count(*) / any_value(s.viewers) AS share
FROM (SELECT DISTINCT movie_name, minute FROM minutes) m
JOIN reached r ON r.movie_name = m.movie_name AND r.last >= m.minute JOIN sizes s ON s.movie_name = m.movie_name
GROUP BY m.movie_name, m.minute
