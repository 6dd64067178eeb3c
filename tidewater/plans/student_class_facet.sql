-- Two classes with most matching students.
WITH docs AS (
    SELECT *, regexp_extract_all(lower(favo), '[a-z0-9]+|\p{Han}') AS toks FROM student_docs
), hits AS (
    SELECT * FROM docs WHERE sex = 'male' AND list_has_any(toks, ['球'])
),
c AS (
    SELECT class_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, class_id) AS r FROM hits GROUP BY class_id
)
SELECT class_id, n FROM c WHERE r <= 2
