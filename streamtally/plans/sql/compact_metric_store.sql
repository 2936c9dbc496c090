-- One row per metric, window and key with summed measures.
SELECT metric, window_start, window_end, country, latitude, longitude, token_md5, request_class, status,
       user_guid, user_ip, movie_name, up_route, organization,
       CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent
FROM metric_rows
GROUP BY ALL
