-- Accounts by first active day, and how many of them are active again so many days later.
WITH active AS (
  SELECT DISTINCT user_guid, window_start::DATE AS day FROM metric_rows WHERE metric = 'user_guid' AND user_guid NOT IN ('', 'null')),
firsts AS (SELECT user_guid, min(day) AS first_day FROM active GROUP BY ALL),
sizes AS (SELECT first_day, count(*) AS everyone FROM firsts GROUP BY ALL)
SELECT first_day, (day - first_day)::INT AS days_since, count(*) AS accounts, count(*) / any_value(everyone) AS share
FROM active JOIN firsts USING (user_guid) JOIN sizes USING (first_day) GROUP BY first_day, day
