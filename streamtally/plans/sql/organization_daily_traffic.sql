-- Requests per UTC day and organization.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, organization, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows WHERE metric = 'organization'
GROUP BY 1, 2
