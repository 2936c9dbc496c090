-- Requests and bytes per UTC day and client IP.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, user_ip,
       CAST(coalesce(sum(CASE WHEN metric = 'user_ip' THEN requests END), 0) AS BIGINT) AS requests,
       CAST(coalesce(sum(CASE WHEN metric = 'ip_byte' THEN bytes_sent END), 0) AS BIGINT) AS bytes_sent
FROM metric_rows WHERE metric IN ('user_ip', 'ip_byte')
GROUP BY 1, 2
