-- Top genders and ages among sale search hits.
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
),
pairs AS (
    SELECT o.*, d.id AS order_detail_id, d.sku_id, d.sku_name, d.order_price, d.exec_ts AS detail_ts
    FROM orders o JOIN details d ON d.order_id = o.id
    WHERE abs(epoch_us(d.exec_ts) - epoch_us(o.exec_ts)) <= 300 * 1000000
), sales AS (
    SELECT p.order_detail_id, p.id AS order_id, p.order_status, p.create_time_text AS create_time,
           p.user_id, p.sku_id, p.sku_name, p.order_price AS sku_price,
           u.gender AS user_gender, u.user_level,
           CAST(COALESCE(floor(datediff('day', try_strptime(NULLIF(u.birthday, ''), '%Y-%m-%d')::DATE,
                                        DATE '2026-05-11') / 365), 0) AS INTEGER) AS user_age,
           strftime(p.create_date, '%Y-%m-%d') AS dt
    FROM pairs p LEFT JOIN users u ON u.id = p.user_id
), hits AS (
    SELECT * FROM sales
    WHERE dt = '2026-05-06'
      AND list_has_all(regexp_extract_all(lower(sku_name), '[a-z0-9]+|\p{Han}'), ['red', 'widget'])
),
g AS (
    SELECT 'gender' AS facet, user_gender AS key, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, user_gender) AS r
    FROM hits WHERE user_gender IS NOT NULL GROUP BY user_gender
), a AS (
    SELECT 'age' AS facet, CAST(user_age AS VARCHAR) AS key, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, user_age) AS r
    FROM hits WHERE user_age IS NOT NULL GROUP BY user_age
)
SELECT facet, key, n FROM g WHERE r <= 2 UNION ALL SELECT facet, key, n FROM a WHERE r <= 100
