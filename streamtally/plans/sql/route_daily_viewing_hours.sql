-- Distinct (hour, title, token) combinations per UTC day and known route.
SELECT CAST(make_timestamp(epoch_us(hour) - epoch_us(hour) % 86400000000) AS DATE) AS day, up_route, CAST(count(*) AS BIGINT) AS viewing_hours FROM (
  SELECT DISTINCT window_start - to_microseconds(epoch_us(window_start) % 3600000000) AS hour, up_route, movie_name, token_md5
  FROM metric_rows WHERE metric = 'ovod' AND up_route IS NOT NULL AND up_route <> 'null')
GROUP BY 1, 2
