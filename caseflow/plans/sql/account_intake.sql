-- Accepted users with gap-free user ids, daily batch ids and organisation ids.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'account_request') WHERE rn = 1
),
bulk AS (
    SELECT submission_id FROM s WHERE (list_filter(answers, lambda x: x.question = 'Request Type'))[1].answer[1] = 'Add users in bulk'
),
u AS (SELECT DISTINCT * FROM upload_rows WHERE submission_id IN (SELECT submission_id FROM bulk)),
approved AS (SELECT DISTINCT cells[1] AS organization FROM sheet_rows WHERE sheet = 'approved_orgs' AND row_num > 1),
per AS (
    SELECT submission_id, count(*) AS n_rows,
           bool_or(first_name = '') AS m1, bool_or(last_name = '') AS m2, bool_or(email = '') AS m3, bool_or(organization = '') AS m4,
           list(first_name || ' ' || last_name ORDER BY seq) FILTER (WHERE NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+')) AS bad
    FROM u GROUP BY submission_id
),
orgs AS (
    SELECT submission_id, list(organization ORDER BY first_seq) AS unk FROM (
        SELECT submission_id, organization, min(seq) AS first_seq FROM u
        WHERE organization NOT IN (SELECT organization FROM approved) GROUP BY ALL
    ) GROUP BY submission_id
),
j AS (
    SELECT b.submission_id, coalesce(per.n_rows, 0) AS n_rows,
           CASE WHEN per.n_rows IS NULL THEN ['first_name', 'last_name', 'email', 'organization']
                ELSE list_filter([CASE WHEN m1 THEN 'first_name' END, CASE WHEN m2 THEN 'last_name' END,
                                  CASE WHEN m3 THEN 'email' END, CASE WHEN m4 THEN 'organization' END], lambda x: x IS NOT NULL) END AS missing,
           coalesce(per.bad, []) AS bad_emails, coalesce(orgs.unk, []) AS unknown_orgs
    FROM bulk b LEFT JOIN per ON per.submission_id = b.submission_id LEFT JOIN orgs ON orgs.submission_id = b.submission_id
),
passed AS (
    SELECT submission_id FROM j WHERE len(missing) = 0 AND len(bad_emails) = 0 AND len(unknown_orgs) = 0
),
req AS (
    SELECT submission_id, submitted_at,
        CAST(timezone('America/New_York', submitted_at) + INTERVAL 300 MINUTE AS DATE) AS day,
        CASE (list_filter(answers, lambda x: x.question = 'Request Type'))[1].answer[1]
            WHEN 'Add users in bulk' THEN 'bulk' WHEN 'Add myself' THEN 'self' WHEN 'No account needed' THEN 'none' ELSE 'other' END AS kind,
        (list_filter(answers, lambda x: x.question = 'Requester First Name'))[1].answer[1] AS rf,
        (list_filter(answers, lambda x: x.question = 'Requester Last Name'))[1].answer[1] AS rl,
        (list_filter(answers, lambda x: x.question = 'Requester Email'))[1].answer[1] AS re,
        (list_filter(answers, lambda x: x.question = 'Requester Organization'))[1].answer[1] AS ro,
        (list_filter(answers, lambda x: x.question = 'User First Name'))[1].answer[1] AS uf,
        (list_filter(answers, lambda x: x.question = 'User Last Name'))[1].answer[1] AS ul,
        (list_filter(answers, lambda x: x.question = 'User Email'))[1].answer[1] AS ue,
        (list_filter(answers, lambda x: x.question = 'User Organization'))[1].answer[1] AS uo
    FROM s
),
bulk_users AS (
    SELECT r.submission_id, r.submitted_at, r.day, u.seq, u.first_name, u.last_name, u.email, u.organization, true AS is_bulk, r.re AS requester_email
    FROM req r JOIN u ON u.submission_id = r.submission_id WHERE r.submission_id IN (SELECT submission_id FROM passed)
),
indiv AS (
    SELECT submission_id, submitted_at, day, 0 AS seq,
           CASE kind WHEN 'self' THEN rf ELSE uf END AS first_name, CASE kind WHEN 'self' THEN rl ELSE ul END AS last_name,
           CASE kind WHEN 'self' THEN re ELSE ue END AS email, CASE kind WHEN 'self' THEN ro ELSE uo END AS organization,
           false AS is_bulk, re AS requester_email
    FROM req WHERE kind IN ('self', 'other')
),
cand AS (SELECT * FROM bulk_users UNION ALL SELECT * FROM indiv),
firsts AS (SELECT email, min((submitted_at, submission_id, seq)) AS f FROM cand WHERE email IS NOT NULL GROUP BY email),
judged AS (
    SELECT i.*, (i.email IS NULL OR (i.submitted_at, i.submission_id, i.seq) = f.f) AS accepted
    FROM indiv i LEFT JOIN firsts f ON f.email = i.email
),
users AS (
    SELECT *, row_number() OVER (ORDER BY submitted_at, submission_id, seq) AS n FROM (
        SELECT * FROM bulk_users UNION ALL SELECT * EXCLUDE (accepted) FROM judged WHERE accepted
    )
),
batches AS (
    SELECT submission_id, count(*) AS n_users,
           'B-' || strftime(day, '%m%d') || '-' || lpad(CAST(row_number() OVER (PARTITION BY day ORDER BY submitted_at, submission_id) AS VARCHAR), 2, '0') AS batch_id,
           day, submitted_at
    FROM users GROUP BY submission_id, day, submitted_at
),
org AS (
    SELECT organization, org_id FROM (
        SELECT cells[1] AS organization, cells[2] AS org_id, row_number() OVER (PARTITION BY cells[1] ORDER BY row_num) AS k
        FROM (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet = 'org_ids' AND row_num > 1)
    ) WHERE k = 1
)
SELECT users.day, b.batch_id, 'N-' || lpad(CAST(users.n AS VARCHAR), 5, '0') AS uid, users.submission_id,
       users.first_name, users.last_name, users.email, users.organization, org.org_id
FROM users JOIN batches b ON b.submission_id = users.submission_id
LEFT JOIN org ON org.organization = users.organization
