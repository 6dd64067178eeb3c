-- Readings per sensor and 5 s arrival window sliding 2 s.
WITH sensor_split AS (
    SELECT line_id, arrived_at, string_split(line, ',') AS f FROM sensor_lines
), sensor_typed AS (
    SELECT line_id, arrived_at, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS tsec, TRY_CAST(f[3] AS DOUBLE) AS vc
    FROM sensor_split WHERE len(f) = 3
), readings AS (
    SELECT line_id, id, tsec, make_timestamp(tsec * 1000000) AS ts, vc, arrived_at
    FROM sensor_typed WHERE tsec IS NOT NULL AND vc IS NOT NULL
),
spread AS (
    SELECT id, vc, s FROM readings, range(0, 4) AS t(k),
           LATERAL (SELECT (floor(epoch_us(arrived_at) / 2000000)::BIGINT - k) * 2 AS s)
    WHERE s * 1000000 > epoch_us(arrived_at) - 5000000
)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       count(*) AS n, sum(vc) AS sum_vc
FROM spread GROUP BY id, s
