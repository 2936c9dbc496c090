-- Stored rows, summed measures and distinct windows per UTC day and metric.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, metric, CAST(count(*) AS BIGINT) AS stored_rows,
       CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent,
       CAST(count(DISTINCT window_start) AS BIGINT) AS distinct_windows
FROM metric_rows
GROUP BY 1, 2
