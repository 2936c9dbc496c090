-- Located requests per country centroid in the period.
SELECT country, latitude, longitude, CAST(sum(requests) AS BIGINT) AS requests
FROM metric_rows WHERE metric = 'country' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'
GROUP BY country, latitude, longitude
