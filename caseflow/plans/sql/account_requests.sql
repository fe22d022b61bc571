-- Account requests typed and classified, with the business day (New York time + 300 minutes).
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'account_request') WHERE rn = 1
),
a AS (
    SELECT submission_id, submitted_at,
        (list_filter(answers, lambda x: x.question = 'Request Type'))[1].answer[1] AS rtype,
        (list_filter(answers, lambda x: x.question = 'Requester First Name'))[1].answer[1] AS rf,
        (list_filter(answers, lambda x: x.question = 'Requester Last Name'))[1].answer[1] AS rl,
        (list_filter(answers, lambda x: x.question = 'Requester Email'))[1].answer[1] AS re,
        (list_filter(answers, lambda x: x.question = 'Requester Organization'))[1].answer[1] AS ro,
        (list_filter(answers, lambda x: x.question = 'User First Name'))[1].answer[1] AS uf,
        (list_filter(answers, lambda x: x.question = 'User Last Name'))[1].answer[1] AS ul,
        (list_filter(answers, lambda x: x.question = 'User Email'))[1].answer[1] AS ue,
        (list_filter(answers, lambda x: x.question = 'User Organization'))[1].answer[1] AS uo,
        (list_filter(answers, lambda x: x.question = 'Upload'))[1].answer[1] AS up
    FROM s
),
k AS (
    SELECT *, CASE rtype WHEN 'Add users in bulk' THEN 'bulk' WHEN 'Add myself' THEN 'self'
                         WHEN 'No account needed' THEN 'none' ELSE 'other' END AS kind
    FROM a
)
SELECT submission_id, submitted_at,
       CAST(timezone('America/New_York', submitted_at) + INTERVAL 300 MINUTE AS DATE) AS day,
       kind, rf AS requester_first, rl AS requester_last, re AS requester_email, ro AS requester_org,
       CASE kind WHEN 'self' THEN rf WHEN 'other' THEN uf END AS user_first,
       CASE kind WHEN 'self' THEN rl WHEN 'other' THEN ul END AS user_last,
       CASE kind WHEN 'self' THEN re WHEN 'other' THEN ue END AS user_email,
       CASE kind WHEN 'self' THEN ro WHEN 'other' THEN uo END AS user_org,
       url_decode(up) AS upload
FROM k
