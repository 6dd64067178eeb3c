-- Three most requested URLs per 10 min window sliding every 5 s, 60 s watermark delay.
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
),
marked AS (
    SELECT *, epoch(event_time)::BIGINT AS tsec,
           max(epoch(event_time)::BIGINT) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm
    FROM access
), counts AS (
    SELECT (floor(tsec / 5)::BIGINT + k) * 5 AS wend, url, count(*) AS clicks
    FROM marked, range(1, 121) AS t(k)
    WHERE wm IS NULL OR wm < (floor(tsec / 5)::BIGINT + k) * 5
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY wend ORDER BY clicks DESC, url) AS rn FROM counts
)
SELECT make_timestamp(wend * 1000000) AS window_end, rn::INTEGER AS rn, url, clicks FROM ranked WHERE rn <= 3
