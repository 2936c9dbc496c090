-- Distinct known tokens with a playlist or segment request in the period.
SELECT CAST(count(DISTINCT token_md5) AS BIGINT) AS viewers
FROM metric_rows
WHERE metric = 'user' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'
  AND request_class IN ('INDEX', 'FIRST_SEG', 'VIDEO_SEG')
  AND token_md5 IS NOT NULL AND token_md5 <> 'null'
