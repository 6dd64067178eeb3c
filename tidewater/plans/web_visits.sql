-- Visits per address, ended by pauses of more than 30 minutes.
WITH access_split AS (
    SELECT line_id, string_split(line, ' ') AS f FROM access_lines
), requests AS (
    SELECT line_id, f[1] AS ip, string_split(f[7], '?')[1] AS path,
           CASE WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}')
                THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')
                WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{2}:\d{2}:\d{2}:\d{2}')
                THEN try_strptime(f[4], '%d/%m/%y:%H:%M:%S') END AS moment
    FROM access_split WHERE len(f) >= 7
), ordered AS (
    SELECT *, lag(moment) OVER (PARTITION BY ip ORDER BY moment, line_id) AS earlier FROM requests WHERE moment IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN earlier IS NULL OR moment - earlier > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY moment, line_id) AS visit
    FROM ordered
)
SELECT ip, min(moment) AS visit_start, max(moment) AS visit_end, count(*) AS requests, count(DISTINCT path) AS pages,
       first(path ORDER BY moment, line_id) AS entry_page, last(path ORDER BY moment, line_id) AS exit_page
FROM numbered GROUP BY ip, visit
