-- Top 10 (day, token_md5) groups by plays over the whole period.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, token_md5, CAST(sum(requests) AS BIGINT) AS plays
FROM metric_rows
WHERE metric = 'user' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND request_class = 'INDEX'
  AND token_md5 IS NOT NULL AND token_md5 <> 'null'
GROUP BY 1, 2
ORDER BY plays DESC, day, token_md5
LIMIT 10
