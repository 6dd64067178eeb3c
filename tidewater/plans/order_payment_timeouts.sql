-- Orders whose deadline passed in the feed before a payment or a deletion.
WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries WHERE entry_type = 'ROWDATA'
), images AS (
    SELECT seq, exec_ts, table_name, op, unnest(rows) AS image, generate_subscripts(rows, 1) AS place FROM entries
), orders AS (
    SELECT DISTINCT ON (image['id']) image['id'] AS order_id, NULLIF(image['user_id'], '') AS user_id,
           TRY_CAST(image['total_amount'] AS DECIMAL(18, 2)) AS amount,
           try_strptime(image['expire_time'], '%Y-%m-%d %H:%M:%S') AS due_at
    FROM images WHERE table_name = 'order_info' AND op = 'INSERT' ORDER BY image['id'], seq, place
)
SELECT o.*, (SELECT min(exec_ts) FROM images p WHERE p.table_name = 'payment_info' AND p.op = 'INSERT'
             AND p.image['order_id'] = o.order_id) AS paid_at
FROM orders o
WHERE due_at <= (SELECT max(exec_ts) FROM binlog_entries) AND NOT EXISTS (
    SELECT 1 FROM images e WHERE e.exec_ts <= o.due_at AND (
        (e.table_name = 'payment_info' AND e.op = 'INSERT' AND e.image['order_id'] = o.order_id)
        OR (e.table_name = 'order_info' AND e.op = 'DELETE' AND e.image['id'] = o.order_id)))
