-- Active outreach changes with resource needs, routed to the specialist list when any need is listed.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'outreach_event') WHERE rn = 1
),
ch AS (
    SELECT submission_id,
           (list_filter(answers, lambda x: x.question = 'Event Status'))[1].answer[1] AS status,
           coalesce((list_filter(answers, lambda x: x.question = 'Resource Needs'))[1].answer, []) AS needs
    FROM s
),
special AS (SELECT DISTINCT cells[1] AS need FROM sheet_rows WHERE sheet = 'specialist_needs' AND row_num > 1)
SELECT submission_id, needs,
       CASE WHEN EXISTS (SELECT 1 FROM special WHERE list_contains(ch.needs, special.need)) THEN 'specialist' ELSE 'general' END AS list
FROM ch WHERE status = 'Active' AND len(needs) > 0
