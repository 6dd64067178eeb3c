-- Sessions per sensor with a 5 s gap.
WITH sensor_split AS (
    SELECT line_id, arrived_at, string_split(line, ',') AS f FROM sensor_lines
), sensor_typed AS (
    SELECT line_id, arrived_at, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS tsec, TRY_CAST(f[3] AS DOUBLE) AS vc
    FROM sensor_split WHERE len(f) = 3
), readings AS (
    SELECT line_id, id, tsec, make_timestamp(tsec * 1000000) AS ts, vc, arrived_at
    FROM sensor_typed WHERE tsec IS NOT NULL AND vc IS NOT NULL
),
ordered AS (
    SELECT id, tsec, lag(tsec) OVER (PARTITION BY id ORDER BY tsec) AS prev FROM readings
), numbered AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR tsec - prev > 5 THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY tsec ROWS UNBOUNDED PRECEDING) AS sid
    FROM ordered
)
SELECT id, make_timestamp(min(tsec) * 1000000) AS session_start, make_timestamp((max(tsec) + 5) * 1000000) AS session_end,
       count(*) AS n
FROM numbered GROUP BY id, sid
