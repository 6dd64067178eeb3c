-- Behaviour and access lines on one activity shape.
WITH behavior_split AS (
    SELECT line_id,
           string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, ',') AS f
    FROM behavior_lines
), behavior_typed AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           TRY_CAST(f[3] AS BIGINT) AS category_id, f[4] AS behavior, TRY_CAST(f[5] AS BIGINT) AS tsec
    FROM behavior_split WHERE len(f) = 5
), behavior AS (
    SELECT line_id, user_id, item_id, category_id, behavior, tsec, make_timestamp(tsec * 1000000) AS ts
    FROM behavior_typed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND tsec IS NOT NULL
),
access_split AS (
    SELECT line_id, string_split(line, ' ') AS f FROM access_lines
), access_typed AS (
    SELECT line_id, f[1] AS ip, f[2] AS user_id, f[6] AS method, f[7] AS url,
           CASE WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}')
                THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')
                WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{2}:\d{2}:\d{2}:\d{2}')
                THEN try_strptime(f[4], '%d/%m/%y:%H:%M:%S') END AS event_time
    FROM access_split WHERE len(f) >= 7
), access AS (
    SELECT * FROM access_typed WHERE event_time IS NOT NULL
)
SELECT 'behavior' AS source, line_id, CAST(user_id AS VARCHAR) AS actor, behavior AS action, ts FROM behavior
UNION ALL
SELECT 'access' AS source, line_id, ip AS actor, method AS action, event_time AS ts FROM access
