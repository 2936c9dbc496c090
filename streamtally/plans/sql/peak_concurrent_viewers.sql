-- The most known tokens with a playback request in one 10-second window of the day, and the first such window.
WITH windows AS (
  SELECT window_start, count(DISTINCT token_md5) AS viewers FROM metric_rows
  WHERE metric = 'user' AND request_class IN ('INDEX', 'FIRST_SEG', 'VIDEO_SEG') AND token_md5 <> 'null' GROUP BY ALL)
SELECT window_start::DATE AS day, viewers AS peak_viewers, window_start AS peak_start FROM windows
QUALIFY row_number() OVER (PARTITION BY window_start::DATE ORDER BY viewers DESC, window_start) = 1
