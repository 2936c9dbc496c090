-- Messages, late arrivals and worst delay per UTC hour of request time.
SELECT ts - to_microseconds(epoch_us(ts) % 3600000000) AS hour,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 600000000) AS BIGINT) AS late_10m,
       CAST(count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 7200000000) AS BIGINT) AS late_2h,
       max((epoch_us(ingest_ts) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM access_messages WHERE ts IS NOT NULL
GROUP BY 1
