-- Order amount of 2026-05-06 per creation hour.
WITH entries AS (
    SELECT DISTINCT ON (seq) seq, exec_ts, table_name, op, rows
    FROM binlog_entries WHERE entry_type = 'ROWDATA'
), images AS (
    SELECT seq, exec_ts, table_name, op, unnest(rows) AS image, generate_subscripts(rows, 1) - 1 AS row_no
    FROM entries
), order_images AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY image['id'] ORDER BY seq) AS r
        FROM images WHERE table_name = 'order_info' AND op = 'INSERT'
    ) WHERE r = 1
), orders AS (
    SELECT image['id'] AS id, image['user_id'] AS user_id, image['order_status'] AS order_status,
           image['consignee_tel'] AS consignee_tel, image['create_time'] AS create_time_text,
           TRY_CAST(NULLIF(image['total_amount'], '') AS DECIMAL(18,2)) AS amount,
           try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
           CAST(try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') AS DATE) AS create_date,
           strftime(try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S'), '%H') AS create_hour,
           exec_ts
    FROM order_images
), detail_images AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY image['id'] ORDER BY seq) AS r
        FROM images WHERE table_name = 'order_detail' AND op = 'INSERT'
    ) WHERE r = 1
), details AS (
    SELECT image['id'] AS id, image['order_id'] AS order_id, image['sku_id'] AS sku_id,
           image['sku_name'] AS sku_name, TRY_CAST(NULLIF(image['order_price'], '') AS DOUBLE) AS order_price,
           TRY_CAST(NULLIF(image['sku_num'], '') AS INTEGER) AS sku_num, exec_ts
    FROM detail_images
), users AS (
    SELECT * FROM (
        SELECT image['id'] AS id, image['login_name'] AS login_name, image['user_level'] AS user_level,
               image['birthday'] AS birthday, image['gender'] AS gender, image['operate_time'] AS operate_time,
               row_number() OVER (PARTITION BY image['id'] ORDER BY seq DESC) AS r
        FROM images WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
    ) WHERE r = 1
)
SELECT create_hour, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM orders WHERE create_date = DATE '2026-05-06' GROUP BY create_hour
