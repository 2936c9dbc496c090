-- Seconds watched per hour of the period (6 per segment request), empty hours null.
WITH buckets AS (
  SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(b) AS bucket
  FROM range(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00'), epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00'),
             3600000000) AS t(b)),
sums AS (
  SELECT window_start - to_microseconds(epoch_us(window_start) % 3600000000) AS bucket, CAST(sum(requests) * 6 AS BIGINT) AS watch_seconds
  FROM metric_rows
  WHERE metric = 'index' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND request_class IN ('FIRST_SEG', 'VIDEO_SEG')
  GROUP BY 1)
SELECT b.bucket, s.watch_seconds FROM buckets b LEFT JOIN sums s USING (bucket)
