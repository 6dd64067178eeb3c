-- Accepted and dropped clicks and top three ads per day and area under the fraud loop (threshold 100).
WITH split AS (
    SELECT arrived_at, string_split(line, ' ') AS f FROM ad_click_lines
), clicks AS (
    SELECT CAST(make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS DATE) AS dt, f[2] AS area, f[4] AS user_id,
           f[5] AS ad_id, floor(epoch_us(arrived_at) / 5000000)::BIGINT AS batch
    FROM split WHERE len(f) = 5 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
), running AS (
    SELECT user_id, batch, sum(count(*)) OVER (PARTITION BY dt, user_id, ad_id ORDER BY batch) AS run
    FROM clicks GROUP BY dt, user_id, ad_id, batch
), bans AS (
    SELECT user_id, min(batch) AS last_batch FROM running WHERE run >= 100 GROUP BY user_id
), judged AS (
    SELECT c.*, COALESCE(c.batch > b.last_batch, false) AS banned FROM clicks c LEFT JOIN bans b USING (user_id)
), ads AS (
    SELECT dt, area, ad_id, count(*) AS n, row_number() OVER (PARTITION BY dt, area ORDER BY count(*) DESC, ad_id) AS rn
    FROM judged WHERE NOT banned GROUP BY dt, area, ad_id
), tops AS (
    SELECT dt, area, '[' || string_agg('{"' || ad_id || '":' || n || '}', ',' ORDER BY rn) || ']' AS top3
    FROM ads WHERE rn <= 3 GROUP BY ALL
)
SELECT dt, area, count(*) FILTER (WHERE NOT banned) AS accepted, count(*) FILTER (WHERE banned) AS dropped,
       COALESCE(any_value(top3), '[]') AS top3
FROM judged LEFT JOIN tops USING (dt, area) GROUP BY dt, area
