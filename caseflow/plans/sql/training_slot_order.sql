-- Distinct training slot labels ranked by their parsed start (unparseable last), with sign-up counts.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'training_signup') WHERE rn = 1
),
slots AS (
    SELECT (list_filter(answers, lambda x: x.question = 'Training Slot'))[1].answer[1] AS slot, submission_id FROM s
),
parsed AS (
    SELECT slot, count(DISTINCT submission_id) AS n_signups,
           try_strptime(regexp_replace(regexp_replace(trim(slot), '^\S+\s+', ''), '\s+', ' ', 'g'), '%m/%d/%y %I:%M %p') AS slot_start
    FROM slots WHERE slot IS NOT NULL GROUP BY slot
)
SELECT slot, slot_start, CAST(row_number() OVER (ORDER BY slot_start ASC NULLS LAST, slot) AS INTEGER) AS rank, n_signups
FROM parsed
