-- Interests per category that lead to the cart and to a purchase.
WITH behavior_split AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM behavior_lines
), steps AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS u, TRY_CAST(f[2] AS BIGINT) AS i, TRY_CAST(f[3] AS BIGINT) AS category_id,
           f[4] AS behavior, TRY_CAST(f[5] AS BIGINT) AS moment
    FROM behavior_split WHERE len(f) = 5
), valid AS (
    SELECT * FROM steps WHERE u IS NOT NULL AND i IS NOT NULL AND category_id IS NOT NULL AND moment IS NOT NULL
), interests AS (
    SELECT u, i, category_id, min(moment) AS begin FROM valid WHERE behavior = 'pv' GROUP BY ALL
), ends AS (
    SELECT n.category_id, n.begin, min(v.moment) FILTER (v.behavior = 'cart') AS cart, min(v.moment) FILTER (v.behavior = 'buy') AS buy
    FROM interests n LEFT JOIN valid v ON v.u = n.u AND v.i = n.i AND v.category_id = n.category_id AND v.moment >= n.begin
    GROUP BY n.u, n.i, n.category_id, n.begin
)
SELECT category_id, count(*) AS viewed, count(cart) AS carted, count(buy) AS bought, avg(buy - begin) AS avg_seconds
FROM ends GROUP BY category_id
