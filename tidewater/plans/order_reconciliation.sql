-- Each order's total beside the sums of its items and payments.
WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries WHERE entry_type = 'ROWDATA' AND op IN ('INSERT', 'UPDATE', 'DELETE')
), images AS (
    SELECT table_name, seq, op, unnest(rows) AS image, generate_subscripts(rows, 1) AS place FROM entries
    WHERE table_name IN ('order_info', 'order_detail', 'payment_info')
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, image['id'] ORDER BY seq DESC, place DESC) AS back
    FROM images WHERE image['id'] <> ''
), kept AS (
    SELECT table_name AS t, CASE WHEN table_name = 'order_info' THEN image['id'] ELSE image['order_id'] END AS order_id,
           CASE WHEN table_name = 'order_detail'
                THEN TRY_CAST(image['order_price'] AS DECIMAL(18,2)) * TRY_CAST(image['sku_num'] AS INTEGER)
                ELSE TRY_CAST(image['total_amount'] AS DECIMAL(18,2)) END AS amount
    FROM placed WHERE back = 1 AND op <> 'DELETE'
), sums AS (
    SELECT order_id, CAST(sum(amount) FILTER (t = 'order_info') AS DECIMAL(18,2)) AS total,
           CAST(sum(amount) FILTER (t = 'order_detail') AS DECIMAL(18,2)) AS items,
           CAST(sum(amount) FILTER (t = 'payment_info') AS DECIMAL(18,2)) AS paid,
           bool_or(t = 'order_info') AS ordered, bool_or(t = 'payment_info') AS payments
    FROM kept WHERE order_id <> '' GROUP BY order_id
)
SELECT order_id, total, items, paid,
       CASE WHEN NOT ordered THEN 'no order' WHEN NOT payments THEN 'unpaid' WHEN paid = total THEN 'settled' ELSE 'mismatch' END AS finding
FROM sums
