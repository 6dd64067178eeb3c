-- Word counts per batch of 100 documents in doc_id order.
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
)
SELECT batch_id, word, count(*) AS n FROM words GROUP BY ALL
