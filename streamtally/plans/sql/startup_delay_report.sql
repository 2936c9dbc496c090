-- Wait from each playlist fetch to the next first segment of the same token and title within 30 seconds.
WITH log AS (
  SELECT DISTINCT topic_partition, msg_offset, ts,
    json_extract_string(value, '$.index') AS request_class,
    nullif(json_extract_string(value, '$.token_md5'), 'NULL') AS token_md5,
    nullif(json_extract_string(value, '$.movie_name'), 'NULL') AS movie_name,
    nullif(json_extract_string(value, '$.organization'), 'NULL') AS organization
  FROM enriched_messages
  WHERE value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'),
requests AS (SELECT * FROM log WHERE token_md5 IS NOT NULL AND token_md5 <> 'null' AND movie_name IS NOT NULL AND movie_name <> 'null'),
starts AS (
  SELECT s.topic_partition, s.msg_offset, s.ts::DATE AS day, s.organization, min(epoch_us(a.ts) - epoch_us(s.ts)) AS delay
  FROM requests s LEFT JOIN requests a ON a.request_class = 'FIRST_SEG' AND a.token_md5 = s.token_md5 AND a.movie_name = s.movie_name
    AND a.ts BETWEEN s.ts AND s.ts + INTERVAL 30 SECOND
  WHERE s.request_class = 'INDEX' GROUP BY ALL)
SELECT day, organization, count(*) AS starts, count(*) FILTER (delay IS NULL) AS unanswered,
  quantile_disc(delay, 0.5) / 1e6 AS median_seconds, quantile_disc(delay, 0.95) / 1e6 AS p95_seconds
FROM starts GROUP BY day, organization
