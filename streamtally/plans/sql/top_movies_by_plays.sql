-- Top 10 (day, movie_name) groups by plays over the whole period.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, movie_name, CAST(sum(requests) AS BIGINT) AS plays
FROM metric_rows
WHERE metric = 'movie' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND request_class = 'INDEX'
  AND movie_name IS NOT NULL AND movie_name <> 'null'
GROUP BY 1, 2
ORDER BY plays DESC, day, movie_name
LIMIT 10
