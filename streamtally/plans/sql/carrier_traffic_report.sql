-- Requests and bytes for every subset of day, country and organization.
WITH log AS (
  SELECT DISTINCT topic_partition, msg_offset, ts,
    nullif(json_extract_string(value, '$.country'), 'null') AS country,
    nullif(json_extract_string(value, '$.organization'), 'NULL') AS organization,
    CASE WHEN regexp_full_match(json_extract_string(value, '$.body_bytes_sent'), '-?[0-9]+')
      THEN TRY_CAST(json_extract_string(value, '$.body_bytes_sent') AS BIGINT) END AS body_bytes_sent
  FROM enriched_messages
  WHERE value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT')
SELECT ts::DATE AS day, country, organization, grouping(ts::DATE) = 1 AS all_days, grouping(country) = 1 AS all_countries,
  grouping(organization) = 1 AS all_organizations, count(*) AS requests, coalesce(sum(body_bytes_sent), 0)::BIGINT AS bytes_sent
FROM log GROUP BY CUBE (ts::DATE, country, organization)
