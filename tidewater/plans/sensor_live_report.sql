-- Final report of each 5 s sensor window with allowed lateness, and its expired readings.
WITH sensor_split AS (
    SELECT line_id, arrived_at, string_split(line, ',') AS f FROM sensor_lines
), sensor_typed AS (
    SELECT line_id, arrived_at, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS tsec, TRY_CAST(f[3] AS DOUBLE) AS vc
    FROM sensor_split WHERE len(f) = 3
), readings AS (
    SELECT line_id, id, tsec, make_timestamp(tsec * 1000000) AS ts, vc, arrived_at
    FROM sensor_typed WHERE tsec IS NOT NULL AND vc IS NOT NULL
),
marked AS (
    SELECT *, max(tsec) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm,
           (floor(tsec / 5)::BIGINT + 1) * 5 AS wend
    FROM readings
),
classed AS (
    SELECT *, CASE WHEN wm IS NULL OR wm < wend THEN 'on_time' WHEN wm < wend + 2 THEN 'allowed' ELSE 'expired' END AS cls
    FROM marked
)
SELECT id, make_timestamp((wend - 5) * 1000000) AS window_start,
       count(*) FILTER (WHERE cls <> 'expired') AS n,
       avg(vc) FILTER (WHERE cls <> 'expired') AS avg_vc,
       max(vc) FILTER (WHERE cls <> 'expired') AS max_vc,
       (count(*) FILTER (WHERE cls = 'on_time') > 0)::BIGINT + count(*) FILTER (WHERE cls = 'allowed') AS reports,
       count(*) FILTER (WHERE cls = 'expired') AS expired
FROM classed GROUP BY id, wend
