-- Plays, segment watch seconds and distinct viewers per UTC day and known title.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, movie_name,
       CAST(coalesce(sum(CASE WHEN metric = 'movie' AND request_class = 'INDEX' THEN requests END), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(CASE WHEN metric = 'movie' AND request_class IN ('FIRST_SEG', 'VIDEO_SEG')
                              THEN requests END), 0) * 6 AS BIGINT) AS watch_seconds,
       CAST(count(DISTINCT CASE WHEN metric = 'ovod' AND token_md5 <> 'null' THEN token_md5 END) AS BIGINT) AS viewers
FROM metric_rows
WHERE metric IN ('movie', 'ovod') AND movie_name IS NOT NULL AND movie_name <> 'null'
GROUP BY 1, 2
