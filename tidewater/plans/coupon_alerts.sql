-- Devices with three coupon users and no item click in a 30 s window.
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
spread AS (
    SELECT e.*, (floor(epoch_us(ts) / 3000000)::BIGINT + k) * 3 AS wend
    FROM events e, range(1, 11) AS t(k)
), windows AS (
    SELECT mid, wend,
           list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
           list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
           list_sort(list(evid), 'ASC', 'NULLS LAST') AS events,
           bool_or(evid = 'clickItem') AS clicked
    FROM spread GROUP BY mid, wend
), alerts AS (
    SELECT *, date_trunc('minute', make_timestamp(wend * 1000000)) AS alert_minute FROM windows
    WHERE len(uids) >= 3 AND NOT COALESCE(clicked, false)
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY mid, alert_minute ORDER BY wend DESC) AS r FROM alerts
)
SELECT mid, alert_minute, uids, item_ids, events, make_timestamp(wend * 1000000) AS ts FROM latest WHERE r = 1
