-- Coupon alerts of three-second batches, late events missing the windows closed by the watermark.
WITH events AS (
    SELECT json_extract_string(value, '$.mid') AS mid, json_extract_string(value, '$.uid') AS uid,
           json_extract_string(value, '$.evid') AS evid, json_extract_string(value, '$.itemid') AS itemid,
           json_extract(value, '$.ts')::BIGINT AS ms, floor(epoch_us(arrived_at) / 3000000)::BIGINT AS batch
    FROM (SELECT * FROM event_records WHERE json_valid(value))
    WHERE json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') AND json_extract_string(value, '$.mid') IS NOT NULL
), marks AS (
    SELECT batch, max(max(ms)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS mark
    FROM events GROUP BY batch
), spread AS (
    SELECT e.*, (floor(ms / 3000)::BIGINT + k) * 3000 AS wend FROM events e, range(1, 11) AS t(k)
), windows AS (
    SELECT mid, wend, list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
           COALESCE(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
           list_sort(list(evid) FILTER (WHERE evid IS NOT NULL)) AS events
    FROM spread JOIN marks USING (batch) WHERE mark IS NULL OR wend > mark
    GROUP BY mid, wend
), alerts AS (
    SELECT mid, date_trunc('minute', make_timestamp(wend * 1000)) AS alert_minute, uids, item_ids, events,
           make_timestamp(wend * 1000) AS ts
    FROM windows WHERE len(uids) >= 3 AND NOT list_contains(events, 'clickItem')
)
SELECT DISTINCT ON (mid, alert_minute) * FROM alerts ORDER BY mid, alert_minute, ts DESC
