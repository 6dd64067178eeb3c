-- Users banned by the per-batch fraud loop (threshold 100).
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
batched AS (
    SELECT *, floor(epoch_us(arrived_at) / 5000000)::BIGINT AS batch FROM clicks
), per_batch AS (
    SELECT dt, user_id, ad_id, batch, count(*) AS c FROM batched GROUP BY ALL
), running AS (
    SELECT *, sum(c) OVER (PARTITION BY dt, user_id, ad_id ORDER BY batch) AS run FROM per_batch
), banned AS (
    SELECT user_id, min(batch) AS ban_batch FROM running WHERE run >= 100 GROUP BY user_id
)
SELECT b.user_id, make_timestamp((b.ban_batch + 1) * 5 * 1000000) AS banned_after, count(*) AS accepted_clicks
FROM banned b JOIN batched c ON c.user_id = b.user_id AND c.batch <= b.ban_batch
GROUP BY b.user_id, b.ban_batch
