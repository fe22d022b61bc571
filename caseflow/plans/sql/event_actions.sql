-- The calendar action of each outreach change, from the change before it in its response.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'outreach_event') WHERE rn = 1
),
ch AS (
    SELECT submission_id, response_id, submitted_at,
           (list_filter(answers, lambda x: x.question = 'Event Status'))[1].answer[1] AS status,
           trim(substr((list_filter(answers, lambda x: x.question = 'ZIP Code'))[1].answer[1], 9)) AS borough
    FROM s
),
o AS (
    SELECT *, row_number() OVER w AS seq, lag(status) OVER w AS prev_status, lag(borough) OVER w AS prev_borough,
           lag(submission_id) OVER w AS prev_submission
    FROM ch WINDOW w AS (PARTITION BY response_id ORDER BY submitted_at, submission_id)
)
SELECT submission_id, response_id, CAST(seq AS INTEGER) AS seq, status,
       CASE WHEN NOT coalesce(prev_status = 'Active', false) AND NOT coalesce(status = 'Active', false) THEN 'marker'
            WHEN NOT coalesce(prev_status = 'Active', false) THEN 'insert'
            WHEN NOT coalesce(status = 'Active', false) THEN 'delete'
            WHEN borough IS DISTINCT FROM prev_borough THEN 'move'
            ELSE 'update' END AS action,
       prev_submission
FROM o
