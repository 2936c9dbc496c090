-- Requests per status label in the period, missing status included.
SELECT status, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows WHERE metric = 'status' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'
GROUP BY status
