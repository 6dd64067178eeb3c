-- Words of at least three characters with occurrences.
WITH doc_lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no
    FROM documents
), line_words AS (
    SELECT doc_id, line_no,
           CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []
                ELSE string_split(rtrim(line, ' '), ' ') END AS ws
    FROM doc_lines
), words AS (
    SELECT doc_id, line_no, unnest(ws) AS word, generate_subscripts(ws, 1) - 1 AS pos FROM line_words
)
SELECT word, count(*) AS n FROM words WHERE length(word) >= 3 GROUP BY word
