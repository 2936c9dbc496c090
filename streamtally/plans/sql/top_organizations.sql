-- Top 10 (day, organization) groups by requests over the whole period.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, organization, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows
WHERE metric = 'organization' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' 
  AND organization IS NOT NULL AND organization <> 'null'
GROUP BY 1, 2
ORDER BY requests DESC, day, organization
LIMIT 10
