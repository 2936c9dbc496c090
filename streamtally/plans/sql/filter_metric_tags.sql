-- Token-and-class rows of playback classes with a known token.
SELECT metric, window_start, window_end, token_md5, request_class, requests
FROM metric_rows
WHERE metric = 'user' AND request_class IN ('INDEX', 'FIRST_SEG', 'VIDEO_SEG')
  AND token_md5 IS NOT NULL AND token_md5 <> 'null'
