-- Neighbouring requests of an account from places further apart than 1000 km/h allows.
WITH messages AS (SELECT ts, CASE WHEN json_valid(value) THEN value END AS value FROM access_messages),
log AS (
  SELECT DISTINCT json_extract_string(value, '$.user_info.user_guid') AS user_guid, ts, c.country, c.latitude, c.longitude
  FROM messages JOIN country_centroids c ON c.country = json_extract_string(value, '$.country')
  WHERE ts IS NOT NULL AND json_type(value) = 'OBJECT' AND json_type(value, '$.user_info') = 'OBJECT' AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
steps AS (
  SELECT user_guid, lag(ts) OVER w AS from_ts, lag(country) OVER w AS from_country, ts AS to_ts, country AS to_country,
    2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lag(latitude) OVER w) / 2) ** 2
      + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w)) * sin(radians(longitude - lag(longitude) OVER w) / 2) ** 2))) AS distance_km
  FROM log WHERE user_guid NOT IN ('', 'null') WINDOW w AS (PARTITION BY user_guid ORDER BY ts, country))
SELECT * FROM steps WHERE distance_km > 1000 * (epoch_us(to_ts) - epoch_us(from_ts)) / 3.6e9
