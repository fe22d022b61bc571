-- Partner rows of every response whose latest change is active, one per distinct partner.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'outreach_event') WHERE rn = 1
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC, submission_id DESC) AS k FROM s
    ) WHERE k = 1
),
a AS (
    SELECT response_id,
        (list_filter(answers, lambda x: x.question = 'Event Status'))[1].answer[1] AS status,
        coalesce((list_filter(answers, lambda x: x.question = 'Community Partners'))[1].answer, []) AS partners,
        (list_filter(answers, lambda x: x.question = 'Event Date'))[1].answer[1] AS date,
        (list_filter(answers, lambda x: x.question = 'Start Time'))[1].answer[1] AS start_time,
        (list_filter(answers, lambda x: x.question = 'Event Title'))[1].answer[1] AS title,
        (list_filter(answers, lambda x: x.question = 'Address'))[1].answer[1] AS address,
        (list_filter(answers, lambda x: x.question = 'ZIP Code'))[1].answer[1] AS zip_label,
        (list_filter(answers, lambda x: x.question = 'Event Description'))[1].answer[1] AS description,
        (list_filter(answers, lambda x: x.question = 'Event Type'))[1].answer[1] AS type,
        (list_filter(answers, lambda x: x.question = 'Initiative'))[1].answer[1] AS initiative,
        (list_filter(answers, lambda x: x.question = 'Market'))[1].answer[1] AS market
    FROM latest
)
SELECT DISTINCT response_id, unnest(partners) AS partner, date, start_time, title, address,
       trim(substr(zip_label, 9)) AS borough, substr(zip_label, 1, 5) AS zip, description, type, initiative, market
FROM a WHERE status = 'Active'
