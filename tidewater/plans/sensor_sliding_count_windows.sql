-- At every second reading, the sum of the last five readings.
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
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS k,
           count(*) OVER (PARTITION BY id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5
    FROM readings
), windows AS (
    SELECT id, k,
           count(*) OVER (PARTITION BY id ORDER BY line_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n,
           sum(vc) OVER (PARTITION BY id ORDER BY line_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sum_vc
    FROM numbered
)
SELECT id, k, n, sum_vc FROM windows WHERE k % 2 = 0
