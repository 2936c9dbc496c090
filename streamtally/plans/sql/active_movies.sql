-- Distinct titles (a missing title counts once) with a playlist or segment request.
SELECT CAST(count(*) AS BIGINT) AS movies FROM (
  SELECT DISTINCT movie_name FROM metric_rows
  WHERE metric = 'movie' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'
    AND request_class IN ('INDEX', 'FIRST_SEG', 'VIDEO_SEG'))
