-- Each device's first startup per day.
WITH posts AS (
    SELECT post_id, received_at, date_trunc('millisecond', received_at) AS ts, body
    FROM app_posts
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), kinds AS (
    SELECT *, CASE WHEN json_extract_string(body, '$.logtype') = 'startup' THEN 'startup' ELSE 'event' END AS kind
    FROM posts
), startups AS (
    SELECT post_id, json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
           json_extract_string(body, '$.appid') AS appid, json_extract_string(body, '$.area') AS area,
           json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.ch') AS ch,
           json_extract_string(body, '$.vs') AS vs, ts,
           CAST(ts AS DATE) AS log_date, strftime(ts, '%H') AS log_hour
    FROM kinds WHERE kind = 'startup' AND json_extract_string(body, '$.mid') IS NOT NULL
), events AS (
    SELECT post_id, json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
           json_extract_string(body, '$.appid') AS appid, json_extract_string(body, '$.area') AS area,
           json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.evid') AS evid,
           json_extract_string(body, '$.pgid') AS pgid, json_extract_string(body, '$.npgid') AS npgid,
           json_extract_string(body, '$.itemid') AS itemid, ts,
           CAST(ts AS DATE) AS log_date, strftime(ts, '%H') AS log_hour
    FROM kinds WHERE kind = 'event'
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, post_id) AS r FROM startups
    ) WHERE r = 1
)
SELECT log_date, mid, post_id, uid, area, os, ch, vs, ts, log_hour FROM firsts
