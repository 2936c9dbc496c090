-- Top 10 (day, user_ip) groups by bytes_sent over the whole period.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, user_ip, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent
FROM metric_rows
WHERE metric = 'ip_byte' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' 
  AND user_ip IS NOT NULL AND user_ip <> 'null'
GROUP BY 1, 2
ORDER BY bytes_sent DESC, day, user_ip
LIMIT 10
