-- pv lines per tumbling hour.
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
)
SELECT make_timestamp((floor(tsec / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end, count(*) AS pv FROM behavior WHERE behavior = 'pv' GROUP BY 1
