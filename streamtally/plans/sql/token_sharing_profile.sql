-- Requests and distinct known IPs (token metric) and distinct known accounts (account metric) per known token.
SELECT token_md5,
       CAST(coalesce(sum(CASE WHEN metric = 'token' THEN requests END), 0) AS BIGINT) AS requests,
       CAST(count(DISTINCT CASE WHEN metric = 'token' AND user_ip <> 'null' THEN user_ip END) AS BIGINT) AS ips,
       CAST(count(DISTINCT CASE WHEN metric = 'user_guid' AND user_guid <> 'null' THEN user_guid END) AS BIGINT) AS accounts
FROM metric_rows
WHERE metric IN ('token', 'user_guid') AND token_md5 IS NOT NULL AND token_md5 <> 'null'
GROUP BY token_md5
