-- Top 10 (day, movie_name, request_class) groups by watch_seconds over the whole period.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, movie_name, request_class, CAST(sum(requests) * 6 AS BIGINT) AS watch_seconds
FROM metric_rows
WHERE metric = 'movie' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND request_class IN ('FIRST_SEG', 'FALSE')
  AND movie_name IS NOT NULL AND movie_name <> 'null'
GROUP BY 1, 2, 3
ORDER BY watch_seconds DESC, day, movie_name, request_class
LIMIT 10
