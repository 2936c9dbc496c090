-- Requests per UTC hour and status label.
SELECT window_start - to_microseconds(epoch_us(window_start) % 3600000000) AS hour, status, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows WHERE metric = 'status'
GROUP BY 1, 2
