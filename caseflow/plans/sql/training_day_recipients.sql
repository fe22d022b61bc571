-- Per training day: the team address, then sign-up e-mails in first-seen order, distinct, comma-joined.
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
    SELECT CAST(slot_start AS DATE) AS day, email, min((submitted_at, submission_id)) AS f
    FROM su WHERE slot_start IS NOT NULL AND email IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT day, list_distinct_ordered AS r FROM (
        SELECT day, list_concat(['training-team@example.org'], list(email ORDER BY f)) AS all_emails FROM firsts GROUP BY day
    ), LATERAL (SELECT list(e ORDER BY i) AS list_distinct_ordered FROM (
        SELECT e, min(i) AS i FROM (SELECT unnest(all_emails) AS e, unnest(range(len(all_emails))) AS i) GROUP BY e
    ))
)
SELECT day, array_to_string(r, ',') AS recipients, CAST(len(r) AS INTEGER) AS n_recipients FROM listed
