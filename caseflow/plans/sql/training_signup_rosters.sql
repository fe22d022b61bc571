-- Every training sign-up with a gap-free sign-up id in arrival order and its slot's meeting details.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'training_signup') WHERE rn = 1
),
su AS (
    SELECT submission_id, submitted_at,
        (list_filter(answers, lambda x: x.question = 'Training Slot'))[1].answer[1] AS slot,
        (list_filter(answers, lambda x: x.question = 'First Name'))[1].answer[1] AS first_name,
        (list_filter(answers, lambda x: x.question = 'Last Name'))[1].answer[1] AS last_name,
        (list_filter(answers, lambda x: x.question = 'Email'))[1].answer[1] AS email,
        (list_filter(answers, lambda x: x.question = 'Organization'))[1].answer[1] AS organization
    FROM s
),
slots AS (
    SELECT time, link, phone, meeting_id FROM (
        SELECT cells[1] AS time, cells[2] AS link, cells[3] AS phone, cells[4] AS meeting_id,
               row_number() OVER (PARTITION BY cells[1] ORDER BY row_num) AS k
        FROM (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet = 'training_slots' AND row_num > 1)
    ) WHERE k = 1
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY submitted_at, submission_id) AS n,
           try_strptime(regexp_replace(regexp_replace(trim(slot), '^\S+\s+', ''), '\s+', ' ', 'g'), '%m/%d/%y %I:%M %p') AS slot_start,
           nullif(regexp_extract(slot, '([0-9]{1,2}:[0-9]{2}\s*[AaPp][Mm])\s*$', 1), '') AS time_text
    FROM su
)
SELECT n.slot, n.slot_start, 'N-' || lpad(CAST(n.n AS VARCHAR), 5, '0') AS signup_id, n.submitted_at,
       n.first_name, n.last_name, n.email, n.organization, t.link, t.phone, t.meeting_id
FROM numbered n LEFT JOIN slots t ON t.time = n.time_text
