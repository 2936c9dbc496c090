-- Top 10 (day, user_ip) groups by requests over the whole period.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, user_ip, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows
WHERE metric = 'user_ip' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' 
  AND user_ip IS NOT NULL AND user_ip <> 'null'
GROUP BY 1, 2
ORDER BY requests DESC, day, user_ip
LIMIT 10
