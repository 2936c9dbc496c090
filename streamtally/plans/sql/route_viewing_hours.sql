-- Distinct (hour, title, token) combinations on route ovod.
SELECT CAST(count(*) AS BIGINT) AS viewing_hours FROM (
  SELECT DISTINCT window_start - to_microseconds(epoch_us(window_start) % 3600000000) AS hour, movie_name, token_md5
  FROM metric_rows
  WHERE metric = 'ovod' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND up_route = 'ovod')
