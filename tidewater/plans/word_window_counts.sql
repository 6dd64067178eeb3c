-- Word counts over the last three batches at every second batch.
WITH docs AS (
    SELECT doc_id, text, (row_number() OVER (ORDER BY doc_id) - 1) // 100 AS batch_id FROM documents
), doc_lines AS (
    SELECT batch_id, unnest(string_split(text, chr(10))) AS line FROM docs
), line_words AS (
    SELECT batch_id,
           CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []
                ELSE string_split(rtrim(line, ' '), ' ') END AS ws
    FROM doc_lines
), words AS (
    SELECT batch_id, unnest(ws) AS word FROM line_words
), per_batch AS (
    SELECT batch_id, word, count(*) AS n FROM words GROUP BY ALL
), last AS (
    SELECT max(batch_id) AS lb FROM docs
), wins AS (
    SELECT w AS window_batch FROM last, range(1, lb + 1, 2) AS t(w)
)
SELECT window_batch, word, sum(n)::BIGINT AS n
FROM wins JOIN per_batch ON per_batch.batch_id BETWEEN window_batch - 2 AND window_batch
GROUP BY ALL
