-- Top 10 token_md5s by the number of distinct (user_ip) values, nulls counted as values.
SELECT token_md5, CAST(count(*) AS BIGINT) AS spread FROM (
  SELECT DISTINCT token_md5, user_ip
  FROM metric_rows
  WHERE metric = 'token' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND token_md5 IS NOT NULL AND token_md5 <> 'null')
GROUP BY token_md5
ORDER BY spread DESC, token_md5
LIMIT 10
