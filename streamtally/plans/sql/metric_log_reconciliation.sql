-- Amounts of the stored metrics against those computed from the log, per day and metric.
WITH log AS (
  SELECT ts, nullif(json_extract_string(value, '$.up_route'), 'NULL') AS up_route, nullif(json_extract_string(value, '$.movie_id'), 'NULL') AS movie_id, nullif(json_extract_string(value, '$.movie_name'), 'NULL') AS movie_name,
    nullif(json_extract_string(value, '$.request'), 'NULL') AS request, json_extract_string(value, '$.index') AS request_class, nullif(json_extract_string(value, '$.movie_segment'), 'null') AS movie_segment,
    nullif(json_extract_string(value, '$.user_guid'), 'null') AS user_guid, nullif(json_extract_string(value, '$.user_ip'), 'NULL') AS user_ip, nullif(json_extract_string(value, '$.host'), 'NULL') AS host, nullif(json_extract_string(value, '$.https'), 'NULL') AS https,
    nullif(json_extract_string(value, '$.status'), 'NULL') AS status,
    CASE WHEN regexp_full_match(nullif(json_extract_string(value, '$.body_bytes_sent'), 'null'), '-?[0-9]+') THEN TRY_CAST(nullif(json_extract_string(value, '$.body_bytes_sent'), 'null') AS BIGINT) END
      AS body_bytes_sent,
    nullif(json_extract_string(value, '$.city'), 'NULL') AS city, nullif(json_extract_string(value, '$.country'), 'null') AS country,
    TRY_CAST(nullif(json_extract_string(value, '$.latitude'), 'EMPTY') AS DOUBLE) AS latitude, TRY_CAST(nullif(json_extract_string(value, '$.longitude'), 'EMPTY') AS DOUBLE) AS longitude,
    nullif(json_extract_string(value, '$.organization'), 'NULL') AS organization, nullif(json_extract_string(value, '$.token_md5'), 'NULL') AS token_md5
  FROM enriched_messages
  WHERE value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'),
windows AS (SELECT *, ts - to_microseconds(epoch_us(ts) % 10000000) AS window_start, ts - to_microseconds(epoch_us(ts) % 10000000) + INTERVAL 10 SECOND AS window_end FROM log),
metrics AS (
  SELECT 'country' AS metric, window_start, window_end, country, latitude, longitude, token_md5,
    NULL AS request_class, NULL AS status, NULL AS user_guid, NULL AS user_ip, NULL AS movie_name, NULL AS up_route,
    NULL AS organization, count(*) AS requests, NULL AS bytes_sent
  FROM windows WHERE latitude IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'user', window_start, window_end, NULL, NULL, NULL, token_md5, request_class, NULL, NULL, NULL,
    NULL, NULL, NULL, count(*), NULL FROM windows GROUP BY ALL
  UNION ALL SELECT 'status', window_start, window_end, NULL, NULL, NULL, NULL, NULL, status, NULL, NULL, NULL, NULL,
    NULL, count(*), NULL FROM windows GROUP BY ALL
  UNION ALL SELECT 'user_guid', window_start, window_end, NULL, NULL, NULL, token_md5, NULL, NULL, user_guid, user_ip,
    NULL, NULL, NULL, count(*), NULL FROM windows GROUP BY ALL
  UNION ALL SELECT 'index', window_start, window_end, NULL, NULL, NULL, NULL, request_class, NULL, NULL, NULL, NULL,
    NULL, NULL, count(*), NULL FROM windows GROUP BY ALL
  UNION ALL SELECT 'user_ip', window_start, window_end, NULL, NULL, NULL, NULL, NULL, NULL, NULL, user_ip, NULL, NULL,
    NULL, count(*), NULL FROM windows GROUP BY ALL
  UNION ALL SELECT 'ip_byte', window_start, window_end, NULL, NULL, NULL, NULL, NULL, NULL, NULL, user_ip, NULL, NULL,
    NULL, NULL, coalesce(sum(body_bytes_sent), 0) FROM windows GROUP BY window_start, window_end, user_ip
  UNION ALL SELECT 'movie', window_start, window_end, NULL, NULL, NULL, NULL, request_class, NULL, NULL, NULL,
    movie_name, NULL, NULL, count(*), NULL FROM windows GROUP BY ALL
  UNION ALL SELECT 'ovod', window_start, window_end, NULL, NULL, NULL, token_md5, NULL, NULL, NULL, NULL, movie_name,
    up_route, NULL, count(*), NULL FROM windows GROUP BY ALL
  UNION ALL SELECT 'token', window_start, window_end, NULL, NULL, NULL, token_md5, NULL, NULL, NULL, user_ip, NULL,
    NULL, NULL, count(*), NULL FROM windows GROUP BY ALL
  UNION ALL SELECT 'organization', window_start, window_end, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    NULL, organization, count(*), NULL FROM windows GROUP BY ALL),
sides AS (
  SELECT metric, window_start, country, latitude, longitude, token_md5, request_class, status, user_guid, user_ip, movie_name, up_route, organization, CASE metric WHEN 'ip_byte' THEN bytes_sent ELSE requests END AS logged, 0 AS stored FROM metrics
  UNION ALL SELECT metric, window_start, country, latitude, longitude, token_md5, request_class, status, user_guid, user_ip, movie_name, up_route, organization, 0, CASE metric WHEN 'ip_byte' THEN bytes_sent ELSE requests END FROM log_metric_rows),
sums AS (SELECT metric, window_start, country, latitude, longitude, token_md5, request_class, status, user_guid, user_ip, movie_name, up_route, organization, coalesce(sum(logged), 0) AS logged, coalesce(sum(stored), 0) AS stored FROM sides GROUP BY ALL)
SELECT window_start::DATE AS day, metric, sum(logged)::BIGINT AS logged, sum(stored)::BIGINT AS stored,
  sum(greatest(logged - stored, 0))::BIGINT AS lost, sum(greatest(stored - logged, 0))::BIGINT AS surplus
FROM sums GROUP BY ALL
