-- Top 10 user_guids by the number of distinct (user_ip) values, nulls counted as values.
SELECT user_guid, CAST(count(*) AS BIGINT) AS spread FROM (
  SELECT DISTINCT user_guid, user_ip
  FROM metric_rows
  WHERE metric = 'user_guid' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND user_guid IS NOT NULL AND user_guid <> 'null')
GROUP BY user_guid
ORDER BY spread DESC, user_guid
LIMIT 10
