-- Daily accepted and rejected counts, unknown countries and unreadable byte counts of the raw topic.
WITH raw AS (
  SELECT ingest_ts, value,
    CASE WHEN value IS NULL OR NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(value, '$.user_info') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
         WHEN json_type(value, '$.user_info') IS NULL OR json_type(value, '$.user_info') = 'NULL' THEN 'missing_user_info'
         WHEN ts IS NULL THEN 'missing_time' END AS reason
  FROM access_messages),
checked AS (
  SELECT CAST(make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 86400000000) AS DATE) AS day, reason,
    CASE WHEN reason IS NULL THEN json_extract_string(value, '$.country') END AS country,
    CASE WHEN reason IS NULL THEN json_extract_string(value, '$.body_bytes_sent') END AS bytes_text
  FROM raw)
SELECT day, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
  CAST(count(*) FILTER (WHERE reason = 'malformed') AS BIGINT) AS malformed,
  CAST(count(*) FILTER (WHERE reason = 'missing_user_info') AS BIGINT) AS missing_user_info,
  CAST(count(*) FILTER (WHERE reason = 'missing_time') AS BIGINT) AS missing_time,
  CAST(count(*) FILTER (WHERE reason IS NULL AND country IS NOT NULL
                        AND country NOT IN (SELECT country FROM country_centroids)) AS BIGINT) AS unknown_country,
  CAST(count(*) FILTER (WHERE reason IS NULL AND NOT coalesce(
        regexp_full_match(bytes_text, '-?[0-9]+') AND TRY_CAST(bytes_text AS BIGINT) IS NOT NULL, false)) AS BIGINT)
    AS unreadable_bytes
FROM checked
GROUP BY day
