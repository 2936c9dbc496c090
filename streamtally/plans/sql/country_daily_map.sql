-- Located requests and distinct known tokens per UTC day and country centroid.
SELECT CAST(make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 86400000000) AS DATE) AS day, country, latitude, longitude, CAST(sum(requests) AS BIGINT) AS requests,
       CAST(count(DISTINCT CASE WHEN token_md5 <> 'null' THEN token_md5 END) AS BIGINT) AS viewers
FROM metric_rows WHERE metric = 'country'
GROUP BY 1, 2, 3, 4
