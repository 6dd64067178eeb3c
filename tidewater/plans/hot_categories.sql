-- Ten categories by clicks, orders and payments, each with its ten busiest sessions.
WITH acts AS (
    SELECT session_id, click_category_id AS category_id, 'click' AS kind FROM visit_actions WHERE click_category_id > -1
    UNION ALL
    SELECT session_id, unnest(list_distinct([TRY_CAST(x AS BIGINT) FOR x IN string_split(order_category_ids, ',')
                                             IF regexp_full_match(x, '[0-9]+')])), 'order' FROM visit_actions
    UNION ALL
    SELECT session_id, unnest(list_distinct([TRY_CAST(x AS BIGINT) FOR x IN string_split(pay_category_ids, ',')
                                             IF regexp_full_match(x, '[0-9]+')])), 'pay' FROM visit_actions
), categories AS (
    SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'order') AS orders,
           count(*) FILTER (WHERE kind = 'pay') AS payments FROM acts GROUP BY category_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY clicks DESC, orders DESC, payments DESC, category_id) AS category_rank FROM categories
), sessions AS (
    SELECT category_id, session_id, count(*) AS actions,
           row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id) AS session_rank
    FROM acts GROUP BY category_id, session_id
)
SELECT category_rank, category_id, clicks, orders, payments, session_rank, session_id, actions
FROM ranked JOIN sessions USING (category_id) WHERE category_rank <= 10 AND session_rank <= 10
