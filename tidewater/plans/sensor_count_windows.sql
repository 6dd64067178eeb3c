-- Sums of every full group of three readings per sensor.
WITH sensor_split AS (
    SELECT line_id, arrived_at, string_split(line, ',') AS f FROM sensor_lines
), sensor_typed AS (
    SELECT line_id, arrived_at, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS tsec, TRY_CAST(f[3] AS DOUBLE) AS vc
    FROM sensor_split WHERE len(f) = 3
), readings AS (
    SELECT line_id, id, tsec, make_timestamp(tsec * 1000000) AS ts, vc, arrived_at
    FROM sensor_typed WHERE tsec IS NOT NULL AND vc IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS k FROM readings
)
SELECT id, (k - 1) // 3 + 1 AS group_no, max(line_id) AS last_line_id, sum(vc) AS sum_vc
FROM numbered GROUP BY id, (k - 1) // 3 + 1 HAVING count(*) = 3
