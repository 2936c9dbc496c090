-- Requests, distinct known tokens and IPs, and active days per known account.
SELECT user_guid, CAST(sum(requests) AS BIGINT) AS requests,
       CAST(count(DISTINCT CASE WHEN token_md5 <> 'null' THEN token_md5 END) AS BIGINT) AS tokens,
       CAST(count(DISTINCT CASE WHEN user_ip <> 'null' THEN user_ip END) AS BIGINT) AS ips,
       CAST(count(DISTINCT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE)) AS BIGINT) AS active_days
FROM metric_rows
WHERE metric = 'user_guid' AND user_guid IS NOT NULL AND user_guid <> 'null'
GROUP BY user_guid
