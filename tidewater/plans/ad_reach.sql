-- Different people per ad and day, and in all up to that day.
WITH fields AS (
    SELECT string_split(line, ' ') AS f FROM ad_click_lines
), clicks AS (
    SELECT f[5] AS ad_id, CAST(make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS DATE) AS dt, f[4] AS user_id
    FROM fields WHERE len(f) = 5 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
), days AS (
    SELECT ad_id, dt, count(*) AS clicks, count(DISTINCT user_id) AS users FROM clicks GROUP BY ad_id, dt
), reached AS (
    SELECT d.ad_id, d.dt, count(DISTINCT c.user_id) AS reach
    FROM days d JOIN clicks c ON c.ad_id = d.ad_id AND c.dt <= d.dt GROUP BY d.ad_id, d.dt
)
SELECT ad_id, dt, clicks, users, reach - coalesce(lag(reach) OVER (PARTITION BY ad_id ORDER BY dt), 0) AS new_users, reach
FROM days JOIN reached USING (ad_id, dt)
