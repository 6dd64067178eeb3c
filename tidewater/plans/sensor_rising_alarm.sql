-- Alarms for sensor levels rising for 5 s.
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
    SELECT id, tsec, line_id, vc, lag(vc) OVER (PARTITION BY id ORDER BY tsec, line_id) AS prev FROM readings
), starts AS (
    SELECT id, tsec, line_id FROM ordered WHERE prev IS NULL OR vc <= prev
), runs AS (
    SELECT id, tsec, lead(tsec) OVER (PARTITION BY id ORDER BY tsec, line_id) AS next_start FROM starts
)
SELECT id, make_timestamp(tsec * 1000000) AS run_start, make_timestamp((tsec + 5) * 1000000) AS alarm_ts
FROM runs WHERE next_start IS NULL OR next_start > tsec + 5
