-- Male students whose hobbies mention 球: total and max age.
WITH docs AS (
    SELECT *, regexp_extract_all(lower(favo), '[a-z0-9]+|\p{Han}') AS toks FROM student_docs
), hits AS (
    SELECT * FROM docs WHERE sex = 'male' AND list_has_any(toks, ['球'])
)
SELECT count(*) AS total, max(age) AS max_age FROM hits
