-- The state template for 2021-03-22 filled with student and employee counts per state code.
WITH sheet AS (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet IN ('school_codes', 'report_template') AND row_num > 1),
k AS (
    SELECT school_id, state_code FROM (
        SELECT cells[1] AS school_id, cells[2] AS state_code, row_number() OVER (PARTITION BY cells[1] ORDER BY row_num) AS rn
        FROM sheet WHERE sheet = 'school_codes'
    ) WHERE rn = 1
),
n AS (
    SELECT k.state_code,
           count(*) FILTER (WHERE c.person_type = 'Student') AS students,
           count(*) FILTER (WHERE c.person_type = 'Employee') AS employees
    FROM school_cases c JOIN k ON k.school_id = c.school_id
    WHERE c.reported_at > TIMESTAMP '2021-03-19 15:45:00' AND c.reported_at <= TIMESTAMP '2021-03-22 15:45:00'
    GROUP BY k.state_code
)
SELECT t.row_num, t.cells[3] AS state_code, '03/22/21' AS report_date,
       coalesce(n.students, 0) AS students, coalesce(n.employees, 0) AS employees
FROM sheet t LEFT JOIN n ON n.state_code = t.cells[3]
WHERE t.sheet = 'report_template'
