-- Distinct tokens with a playlist or segment request; a missing token counts once.
SELECT CAST(count(*) AS BIGINT) AS viewers FROM (
  SELECT DISTINCT token_md5 FROM metric_rows
  WHERE metric = 'user' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'
    AND request_class IN ('INDEX', 'FIRST_SEG', 'VIDEO_SEG')
    AND token_md5 IS DISTINCT FROM 'null')
