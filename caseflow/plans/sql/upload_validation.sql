-- Each bulk upload judged as a whole: blank required cells, malformed e-mails, unapproved organisations.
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
)
SELECT submission_id, CAST(n_rows AS BIGINT) AS n_rows, missing, bad_emails, unknown_orgs,
       len(missing) = 0 AND len(bad_emails) = 0 AND len(unknown_orgs) = 0 AS passed,
       concat_ws(chr(10),
           CASE WHEN len(missing) > 0 THEN 'Missing required values in column(s): ' || array_to_string(missing, ', ') END,
           CASE WHEN len(bad_emails) > 0 THEN 'Invalid e-mail address for: ' || array_to_string(bad_emails, ', ') END,
           CASE WHEN len(unknown_orgs) > 0 THEN 'Organization(s) not on the approved list: ' || array_to_string(unknown_orgs, ', ') END
       ) AS details
FROM j
