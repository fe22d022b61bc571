-- Case rows of Monday 2021-03-22's window (Friday 15:45, Monday 15:45] with their state code.
WITH sheet AS (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet = 'school_codes' AND row_num > 1),
k AS (
    SELECT school_id, state_code FROM (
        SELECT cells[1] AS school_id, cells[2] AS state_code, row_number() OVER (PARTITION BY cells[1] ORDER BY row_num) AS rn FROM sheet
    ) WHERE rn = 1
)
SELECT c.case_id, c.reported_at, c.school_id, c.person_type, k.state_code
FROM school_cases c LEFT JOIN k ON k.school_id = c.school_id
WHERE c.reported_at > TIMESTAMP '2021-03-19 15:45:00' AND c.reported_at <= TIMESTAMP '2021-03-22 15:45:00'
