-- Typed rows of the valid access-log lines.
WITH access_split AS (
    SELECT line_id, string_split(line, ' ') AS f FROM access_lines
), access_typed AS (
    SELECT line_id, f[1] AS ip, f[2] AS user_id, f[6] AS method, f[7] AS url,
           CASE WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}')
                THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')
                WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{2}:\d{2}:\d{2}:\d{2}')
                THEN try_strptime(f[4], '%d/%m/%y:%H:%M:%S') END AS event_time
    FROM access_split WHERE len(f) >= 7
), access AS (
    SELECT * FROM access_typed WHERE event_time IS NOT NULL
)
SELECT line_id, ip, user_id, event_time, method, url FROM access
