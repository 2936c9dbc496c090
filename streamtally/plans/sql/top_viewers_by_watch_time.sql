-- Top 10 (day, token_md5, request_class) groups by watch_seconds over the whole period.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, token_md5, request_class, CAST(sum(requests) * 6 AS BIGINT) AS watch_seconds
FROM metric_rows
WHERE metric = 'user' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND request_class IN ('FIRST_SEG', 'FALSE')
  AND token_md5 IS NOT NULL AND token_md5 <> 'null'
GROUP BY 1, 2, 3
ORDER BY watch_seconds DESC, day, token_md5, request_class
LIMIT 10
