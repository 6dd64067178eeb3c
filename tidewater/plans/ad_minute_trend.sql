-- Per ad and 2 min arrival window sliding 5 s, clicks per click minute.
WITH ad_split AS (
    SELECT kafka_partition, kafka_offset, arrived_at, string_split(line, ' ') AS f FROM ad_click_lines
), ad_typed AS (
    SELECT kafka_partition, kafka_offset, arrived_at, TRY_CAST(f[1] AS BIGINT) AS ms,
           f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
    FROM ad_split WHERE len(f) = 5
), clicks AS (
    SELECT kafka_partition, kafka_offset, arrived_at, make_timestamp(ms * 1000) AS ts,
           CAST(make_timestamp(ms * 1000) AS DATE) AS dt, area, city, user_id, ad_id
    FROM ad_typed WHERE ms IS NOT NULL
),
spread AS (
    SELECT (floor(epoch_us(arrived_at) / 5000000)::BIGINT + k) * 5 AS wend, ad_id,
           date_trunc('minute', ts) AS minute
    FROM clicks, range(1, 25) AS t(k)
), per_minute AS (
    SELECT wend, ad_id, minute, count(*) AS n FROM spread GROUP BY ALL
)
SELECT make_timestamp(wend * 1000000) AS window_end, ad_id,
       '[' || string_agg('{"' || strftime(minute, '%H:%M') || '":' || n || '}', ',' ORDER BY minute) || ']' AS trend
FROM per_minute GROUP BY wend, ad_id
