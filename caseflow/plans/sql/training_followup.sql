-- The follow-up for training day 2021-06-15: team address then first-seen sign-up e-mails, and the five resources.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'training_signup') WHERE rn = 1
),
su AS (
    SELECT submission_id, submitted_at,
           (list_filter(answers, lambda x: x.question = 'Email'))[1].answer[1] AS email,
           try_strptime(regexp_replace(regexp_replace(trim((list_filter(answers, lambda x: x.question = 'Training Slot'))[1].answer[1]), '^\S+\s+', ''), '\s+', ' ', 'g'),
                        '%m/%d/%y %I:%M %p') AS slot_start
    FROM s
),
firsts AS (
    SELECT email, min((submitted_at, submission_id)) AS f FROM su
    WHERE CAST(slot_start AS DATE) = DATE '2021-06-15' AND email IS NOT NULL GROUP BY email
),
ordered AS (
    SELECT list(e ORDER BY i) AS r FROM (
        SELECT e, min(i) AS i FROM (
            SELECT 'training-team@example.org' AS e, 0 AS i
            UNION ALL SELECT email, row_number() OVER (ORDER BY f) FROM firsts
        ) GROUP BY e
    )
),
res AS (
    SELECT list(cells[1] ORDER BY row_num) AS resources, list(cells[2] ORDER BY row_num) AS links
    FROM (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet = 'followup_settings' AND row_num > 1)
)
SELECT DATE '2021-06-15' AS day, array_to_string(r, ',') AS recipients, CAST(len(r) AS INTEGER) AS n_recipients, resources, links
FROM ordered, res
WHERE EXISTS (SELECT 1 FROM firsts)
