-- Every answer of every submission (deliveries collapsed) with its 1-based position.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions) WHERE rn = 1
),
q AS (SELECT submission_id, form, unnest(answers) AS qa FROM s)
SELECT submission_id, form, qa.question AS question,
       CAST(unnest(range(1, len(qa.answer) + 1)) AS INTEGER) AS pos, unnest(qa.answer) AS answer
FROM q
