-- Startups per 5 s batch before and after dedup stages.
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
b AS (
    SELECT *, floor(epoch_us(ts) / 5000000)::BIGINT AS batch FROM startups
), firstb AS (
    SELECT log_date, mid, min(batch) AS fb FROM b GROUP BY ALL
), marked AS (
    SELECT b.*, b.batch = f.fb AS is_new FROM b JOIN firstb f USING (log_date, mid)
)
SELECT make_timestamp(batch * 5 * 1000000) AS batch_start, count(*) AS n_in,
       count(*) FILTER (WHERE is_new) AS n_new,
       count(DISTINCT CASE WHEN is_new THEN log_date::VARCHAR || '|' || mid END) AS n_kept
FROM marked GROUP BY batch
