-- Requests per hour bucket and client IP.
SELECT window_start - to_microseconds(epoch_us(window_start) % 3600000000) AS bucket_start, user_ip, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows WHERE metric = 'user_ip'
GROUP BY 1, 2
