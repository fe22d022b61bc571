-- Counts per report day and state code; windows close at 15:45, weekend windows fold into Monday.
WITH sheet AS (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet = 'school_codes' AND row_num > 1),
k AS (
    SELECT school_id, state_code FROM (
        SELECT cells[1] AS school_id, cells[2] AS state_code, row_number() OVER (PARTITION BY cells[1] ORDER BY row_num) AS rn FROM sheet
    ) WHERE rn = 1
),
d AS (
    SELECT c.*, CAST(c.reported_at + INTERVAL 495 MINUTE - INTERVAL 1 MICROSECOND AS DATE) AS d0 FROM school_cases c
)
SELECT
    CASE dayofweek(d.d0) WHEN 6 THEN d.d0 + 2 WHEN 0 THEN d.d0 + 1 ELSE d.d0 END AS report_day,
    k.state_code,
    count(*) FILTER (WHERE d.person_type = 'Student') AS students,
    count(*) FILTER (WHERE d.person_type = 'Employee') AS employees,
    count(*) FILTER (WHERE d.person_type IS NULL OR d.person_type NOT IN ('Student', 'Employee')) AS other
FROM d JOIN k ON k.school_id = d.school_id
WHERE k.state_code IS NOT NULL
GROUP BY ALL
