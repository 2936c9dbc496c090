-- Raw messages that cannot be enriched, with the reason.
WITH raw AS (
  SELECT msg_offset, topic_partition, ts, value,
    CASE WHEN value IS NULL OR NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(value, '$.user_info') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
         WHEN json_type(value, '$.user_info') IS NULL OR json_type(value, '$.user_info') = 'NULL' THEN 'missing_user_info'
         WHEN ts IS NULL THEN 'missing_time' END AS reason
  FROM access_messages),
fields AS (
  SELECT ts, json_extract_string(value, '$.up_route') AS up_route, json_extract_string(value, '$.movie_id') AS movie_id, json_extract_string(value, '$.movie_name') AS movie_name,
    json_extract_string(value, '$.request') AS request, json_extract_string(value, '$.movie_segment') AS movie_segment, json_extract_string(value, '$.user_info.user_guid') AS user_guid,
    json_extract_string(value, '$.user_info.user_ip') AS user_ip, json_extract_string(value, '$.host') AS host, json_extract_string(value, '$.https') AS https, json_extract_string(value, '$.user_info.status') AS status,
    json_extract_string(value, '$.body_bytes_sent') AS bytes_text, json_extract_string(value, '$.city') AS city, json_extract_string(value, '$.country') AS country,
    json_extract_string(value, '$.organization') AS organization, json_extract_string(value, '$.token_md5') AS token_md5
  FROM raw WHERE reason IS NULL),
log AS (
  SELECT f.ts, f.up_route, f.movie_id, f.movie_name, f.request,
    CASE WHEN contains(f.movie_segment, 'seg-1-v1-a1.ts') THEN 'FIRST_SEG'
         WHEN contains(f.movie_segment, 'v1-a1.ts') THEN 'VIDEO_SEG'
         WHEN contains(f.movie_segment, 'index-v1-a1.m3u8') THEN 'INDEX' ELSE 'FALSE' END AS request_class,
    f.movie_segment, f.user_guid, f.user_ip, f.host, f.https, f.status,
    CASE WHEN regexp_full_match(f.bytes_text, '-?[0-9]+') THEN TRY_CAST(f.bytes_text AS BIGINT) END AS body_bytes_sent,
    f.city, f.country, c.latitude, c.longitude, f.organization, f.token_md5
  FROM fields f LEFT JOIN country_centroids c ON f.country = c.country)
SELECT msg_offset, topic_partition, ts, value, reason FROM raw WHERE reason IS NOT NULL
