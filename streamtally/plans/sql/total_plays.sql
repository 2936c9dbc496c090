-- Playlist fetches in the period.
SELECT CAST(coalesce(sum(requests), 0) AS BIGINT) AS plays
FROM metric_rows
WHERE metric = 'index' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND request_class = 'INDEX'
