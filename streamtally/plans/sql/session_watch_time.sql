-- Playback sessions per token and title: a new one at every playlist fetch and after 30 idle seconds.
WITH log AS (
  SELECT DISTINCT topic_partition, msg_offset, ts,
    json_extract_string(value, '$.index') AS request_class,
    nullif(json_extract_string(value, '$.token_md5'), 'NULL') AS token_md5,
    nullif(json_extract_string(value, '$.movie_name'), 'NULL') AS movie_name
  FROM enriched_messages
  WHERE value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'),
moments AS (
  SELECT token_md5, movie_name, ts, bool_or(request_class = 'INDEX') AS playlist, count(*) FILTER (request_class <> 'INDEX') AS segments
  FROM log WHERE request_class IN ('INDEX', 'FIRST_SEG', 'VIDEO_SEG') AND token_md5 IS NOT NULL AND token_md5 <> 'null' AND movie_name IS NOT NULL AND movie_name <> 'null' GROUP BY ALL),
starts AS (
  SELECT *, playlist OR coalesce(ts - lag(ts) OVER w > INTERVAL 30 SECOND, true) AS starts FROM moments WINDOW w AS (PARTITION BY token_md5, movie_name ORDER BY ts)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY token_md5, movie_name ORDER BY ts) AS session FROM starts)
SELECT token_md5, movie_name, min(ts) AS session_start, max(ts) AS session_end, bool_or(playlist) AS has_playlist,
  sum(segments)::BIGINT AS segments, (6 * sum(segments))::BIGINT AS watch_seconds
FROM numbered GROUP BY token_md5, movie_name, session
