-- Hours in which a host served less than half the median of the same hour on the seven days before.
WITH messages AS (SELECT topic_partition, msg_offset, ts, CASE WHEN json_valid(value) THEN value END AS value FROM access_messages),
log AS (
  SELECT DISTINCT topic_partition, msg_offset, epoch_us(ts) // 3600000000 AS hour, json_extract_string(value, '$.host') AS host
  FROM messages
  WHERE ts IS NOT NULL AND json_type(value) = 'OBJECT' AND json_type(value, '$.user_info') = 'OBJECT'),
counts AS (SELECT host, hour, count(*) AS n FROM log WHERE host IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT host, hour FROM (SELECT DISTINCT host FROM counts), (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM counts)),
judged AS (
  SELECT g.host, g.hour, coalesce(any_value(c.n), 0) AS requests, median(coalesce(p.n, 0))::BIGINT AS usual
  FROM grid g CROSS JOIN range(1, 8) d(days) LEFT JOIN counts c ON c.host = g.host AND c.hour = g.hour
  LEFT JOIN counts p ON p.host = g.host AND p.hour = g.hour - 24 * d.days GROUP BY g.host, g.hour)
SELECT host, make_timestamp(hour * 3600000000) AS hour, requests, usual FROM judged WHERE requests < 0.5 * usual
