-- Running sum and maximum per sensor in arrival order.
WITH sensor_split AS (
    SELECT line_id, arrived_at, string_split(line, ',') AS f FROM sensor_lines
), sensor_typed AS (
    SELECT line_id, arrived_at, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS tsec, TRY_CAST(f[3] AS DOUBLE) AS vc
    FROM sensor_split WHERE len(f) = 3
), readings AS (
    SELECT line_id, id, tsec, make_timestamp(tsec * 1000000) AS ts, vc, arrived_at
    FROM sensor_typed WHERE tsec IS NOT NULL AND vc IS NOT NULL
)
SELECT line_id, id,
       sum(vc) OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS running_sum,
       max(vc) OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS running_max
FROM readings
