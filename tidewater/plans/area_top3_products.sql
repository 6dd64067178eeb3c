-- Per area the three most clicked product names with a city remark.
WITH clicks AS (
    SELECT c.area, p.product_name, COALESCE(c.city_name, 'null') AS city
    FROM visit_actions v
    LEFT JOIN city_info c ON c.city_id = v.city_id
    LEFT JOIN product_info p ON p.product_id = v.click_product_id
    WHERE v.click_product_id > -1
), per_city AS (
    SELECT area, product_name, city, count(*) AS n FROM clicks GROUP BY ALL
), groups AS (
    SELECT area, product_name, sum(n) AS ct, count(*) AS cities FROM per_city GROUP BY ALL
), top_cities AS (
    SELECT pc.*, g.ct, g.cities,
           row_number() OVER (PARTITION BY pc.area, pc.product_name ORDER BY pc.n DESC, pc.city) AS r
    FROM per_city pc JOIN groups g ON g.area IS NOT DISTINCT FROM pc.area
                                   AND g.product_name IS NOT DISTINCT FROM pc.product_name
), remarks AS (
    SELECT area, product_name, any_value(ct) AS ct, any_value(cities) AS cities,
           string_agg(city || ':' || printf('%.2f', round_even(n / ct * 100, 2)) || '%', ',' ORDER BY r) AS top2,
           1 - sum(n / ct) AS rest
    FROM top_cities WHERE r <= 2 GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY area ORDER BY ct DESC) AS rk FROM remarks
)
SELECT area, product_name, ct,
       CASE WHEN cities > 2 THEN top2 || ',其他:' || printf('%.2f', round_even(rest * 100, 2)) || '%' ELSE top2 END AS city_remark
FROM ranked WHERE rk <= 3
