-- Clicks per day, area and ad.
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
)
SELECT dt, area, ad_id, count(*) AS n FROM clicks GROUP BY ALL
