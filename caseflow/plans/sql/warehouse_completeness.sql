-- Populated values per warehouse field and month of last modification (from 2021-01-04), with Overall.
WITH w AS (
    SELECT *, strftime(CAST(d AS DATE), '%b') AS month FROM (
        SELECT *, CASE WHEN regexp_full_match(substr(last_modified_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(substr(last_modified_date, 1, 10), '%Y-%m-%d') END AS d
        FROM warehouse_records
    ) WHERE d >= TIMESTAMP '2021-01-04'
),
long AS (
    SELECT month, unnest([
        {'field_name': 'status', 'v': status},
        {'field_name': 'borough', 'v': borough},
        {'field_name': 'age', 'v': age},
        {'field_name': 'onset_date', 'v': onset_date},
        {'field_name': 'phone', 'v': phone},
        {'field_name': 'language', 'v': language},
        {'field_name': 'notes', 'v': notes},
        {'field_name': 'vaccinated', 'v': vaccinated}
    ], recursive := true) FROM w
),
flagged AS (
    SELECT field_name, month, (v IS NOT NULL AND regexp_replace(v, '^\s+|\s+$', '', 'g') <> '') AS p FROM long
),
fields AS (SELECT unnest(['status', 'borough', 'age', 'onset_date', 'phone', 'language', 'notes', 'vaccinated']) AS field_name)
SELECT f.field_name, 'Overall' AS period, count(*) FILTER (WHERE fl.p) AS populated
FROM fields f LEFT JOIN flagged fl ON fl.field_name = f.field_name GROUP BY f.field_name
UNION ALL
SELECT field_name, month AS period, count(*) FILTER (WHERE p) AS populated FROM flagged WHERE month IS NOT NULL GROUP BY ALL
