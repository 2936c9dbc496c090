-- Enriched messages that are JSON objects, decoded with markers turned into nulls.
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
  WHERE value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT')
SELECT ts, up_route, movie_id, movie_name, request, request_class, movie_segment, user_guid, user_ip, host, https, status, body_bytes_sent, city, country, latitude, longitude, organization, token_md5 FROM log
