-- The 10 largest per-window request sums of the client-IP metric.
SELECT window_start, user_ip, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows WHERE metric = 'user_ip'
GROUP BY 1, 2
ORDER BY requests DESC, window_start, user_ip NULLS LAST
LIMIT 10
