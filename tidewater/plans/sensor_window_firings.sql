-- Firings of 5 s sensor windows: on time, then once per allowed late reading.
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
kept AS (
    SELECT *, CASE WHEN wm IS NULL OR wm < wend THEN 'on_time' ELSE 'allowed' END AS cls
    FROM marked WHERE wm IS NULL OR wm < wend + 2
), on_time AS (
    SELECT id, wend, count(*) FILTER (WHERE cls = 'on_time') AS n0 FROM kept GROUP BY id, wend
), late AS (
    SELECT k.id, k.wend, k.line_id, o.n0,
           row_number() OVER (PARTITION BY k.id, k.wend ORDER BY k.line_id) AS j
    FROM kept k JOIN on_time o USING (id, wend) WHERE k.cls = 'allowed'
)
SELECT id, make_timestamp((wend - 5) * 1000000) AS window_start, make_timestamp(wend * 1000000) AS window_end,
       1::BIGINT AS firing, n0 AS n, NULL::BIGINT AS late_line_id
FROM on_time WHERE n0 > 0
UNION ALL
SELECT id, make_timestamp((wend - 5) * 1000000), make_timestamp(wend * 1000000),
       (j + CASE WHEN n0 > 0 THEN 1 ELSE 0 END)::BIGINT, n0 + j, line_id
FROM late
