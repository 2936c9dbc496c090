-- Requests per UTC hour and request class.
SELECT window_start - to_microseconds(epoch_us(window_start) % 3600000000) AS hour, request_class, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows WHERE metric = 'index'
GROUP BY 1, 2
