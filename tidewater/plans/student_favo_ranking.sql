-- BM25 score and rank of each student search hit.
WITH docs AS (
    SELECT *, regexp_extract_all(lower(favo), '[a-z0-9]+|\p{Han}') AS toks FROM student_docs
), hits AS (
    SELECT * FROM docs WHERE sex = 'male' AND list_has_any(toks, ['球'])
),
corpus AS (
    SELECT * FROM docs WHERE favo IS NOT NULL
), stats AS (
    SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM corpus
), qt AS (
    SELECT '球' AS t
), dfs AS (
    SELECT qt.t, count(c.stu_id) AS df FROM qt LEFT JOIN corpus c ON list_contains(c.toks, qt.t) GROUP BY qt.t
), terms AS (
    SELECT h.stu_id, len(h.toks) AS dl, dfs.t, dfs.df, len(list_filter(h.toks, lambda x: x = dfs.t)) AS tf
    FROM hits h, dfs
), scores AS (
    SELECT stu_id, sum(CASE WHEN tf > 0 THEN ln(1 + (n_docs - df + 0.5) / (df + 0.5))
                                 * tf * (1.2 + 1) / (tf + 1.2 * (1 - 0.75 + 0.75 * dl / avgdl)) ELSE 0 END) AS score
    FROM terms, stats GROUP BY stu_id
)
SELECT stu_id, score, row_number() OVER (ORDER BY score DESC, stu_id) AS rn FROM scores
