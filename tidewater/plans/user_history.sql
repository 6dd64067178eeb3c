-- Versions of each user with the time they held.
WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries
    WHERE entry_type = 'ROWDATA' AND table_name = 'user_info' AND op IN ('INSERT', 'UPDATE', 'DELETE')
), images AS (
    SELECT seq, exec_ts, op = 'DELETE' AS gone, unnest(rows) AS image, generate_subscripts(rows, 1) AS place FROM entries
), typed AS (
    SELECT image['id'] AS id, seq, place, exec_ts, gone, image['login_name'] AS login_name, image['user_level'] AS user_level,
           image['birthday'] AS birthday, image['gender'] AS gender
    FROM images WHERE image['id'] <> ''
), compared AS (
    SELECT *, coalesce(NOT lag(gone) OVER w, false) AS was_open,
           login_name IS NOT DISTINCT FROM lag(login_name) OVER w AND user_level IS NOT DISTINCT FROM lag(user_level) OVER w
           AND birthday IS NOT DISTINCT FROM lag(birthday) OVER w AND gender IS NOT DISTINCT FROM lag(gender) OVER w AS same
    FROM typed WINDOW w AS (PARTITION BY id ORDER BY seq, place)
), turns AS (
    SELECT *, lead(exec_ts) OVER (PARTITION BY id ORDER BY seq, place) AS valid_to
    FROM compared WHERE CASE WHEN gone THEN was_open ELSE NOT (was_open AND same) END
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq, place) AS version, login_name, user_level, birthday, gender,
       exec_ts AS valid_from, valid_to
FROM turns WHERE NOT gone
