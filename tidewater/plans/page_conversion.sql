-- Jumps from each page to the next one of the same session, as a share of the page's views.
WITH views AS (
    SELECT DISTINCT session_id, action_time, page_id FROM visit_actions
), jumps AS (
    SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM views
), pages AS (
    SELECT page_id AS from_page, count(*) AS views FROM views GROUP BY page_id
)
SELECT from_page, to_page, count(*) AS jumps, any_value(views) AS views, count(*) / any_value(views) AS rate
FROM jumps JOIN pages USING (from_page) WHERE to_page IS NOT NULL GROUP BY from_page, to_page
