-- Ten most relevant products of each searched keyword, with the clicks of its searchers.
WITH names AS (
    SELECT product_id, regexp_extract_all(lower(product_name), '[a-z0-9]+|\p{Han}') AS toks FROM product_info
), stats AS (
    SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM names
), keywords AS (
    SELECT DISTINCT search_keyword AS keyword FROM visit_actions WHERE search_keyword IS NOT NULL
), asked AS (
    SELECT keyword, unnest(list_distinct(regexp_extract_all(lower(keyword), '[a-z0-9]+|\p{Han}'))) AS t FROM keywords
), dfs AS (
    SELECT keyword, t, count(*) AS df FROM asked JOIN names ON list_contains(toks, t) GROUP BY keyword, t
), terms AS (
    SELECT keyword, product_id, df, len(toks) AS dl, len(list_filter(toks, lambda x: x = t)) AS tf
    FROM dfs JOIN names ON list_contains(toks, t)
), scores AS (
    SELECT keyword, product_id, sum(ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * tf * 2.2
                                    / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM terms, stats GROUP BY keyword, product_id
), searches AS (
    SELECT session_id, search_keyword AS keyword, min(action_time) AS first_at
    FROM visit_actions WHERE search_keyword IS NOT NULL GROUP BY ALL
), clicked AS (
    SELECT keyword, click_product_id AS product_id, count(*) AS clicks
    FROM visit_actions v JOIN searches s ON v.session_id = s.session_id AND v.action_time >= s.first_at GROUP BY ALL
), placed AS (
    SELECT keyword, product_id, score, coalesce(clicks, 0) AS clicks, count(*) OVER (PARTITION BY keyword) AS hits,
           row_number() OVER (PARTITION BY keyword ORDER BY round(score, 6) DESC, coalesce(clicks, 0) DESC, product_id) AS rn
    FROM scores LEFT JOIN clicked USING (keyword, product_id)
)
SELECT keyword, rn, product_id, score, hits, clicks FROM placed WHERE rn <= 10
