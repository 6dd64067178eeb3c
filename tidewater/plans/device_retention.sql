-- Devices by first startup day and days until each return.
WITH days AS (
    SELECT DISTINCT json_extract_string(body, '$.mid') AS mid, CAST(received_at AS DATE) AS day FROM app_posts
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.logtype') = 'startup'
      AND json_extract_string(body, '$.mid') IS NOT NULL
), firsts AS (
    SELECT mid, min(day) AS first_day FROM days GROUP BY mid
), new AS (
    SELECT first_day, count(*) AS devices FROM firsts GROUP BY first_day
)
SELECT f.first_day, (d.day - f.first_day)::INT AS day_no, count(*) AS devices, count(*) / any_value(n.devices) AS share
FROM days d JOIN firsts f USING (mid) JOIN new n USING (first_day) GROUP BY ALL
