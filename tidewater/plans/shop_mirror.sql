-- Rows of the shop database after all changes of its feed.
WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries
    WHERE entry_type = 'ROWDATA' AND table_name IS NOT NULL AND op IN ('INSERT', 'UPDATE', 'DELETE')
), images AS (
    SELECT db_name, table_name, seq, op, unnest(rows) AS image, generate_subscripts(rows, 1) AS place FROM entries
), placed AS (
    SELECT *, image['id'] AS id, row_number() OVER (PARTITION BY db_name, table_name, image['id']
                                                    ORDER BY seq DESC, place DESC) AS back
    FROM images WHERE image['id'] <> ''
)
SELECT db_name, table_name, id, seq, to_json(image) AS image FROM placed WHERE back = 1 AND op <> 'DELETE'
