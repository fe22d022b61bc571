-- One person id per source id: the row with the highest seq wins, even when its person id is NULL.
SELECT source_id, person_id
FROM (
    SELECT source_id, person_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn
    FROM person_crosswalk
)
WHERE rn = 1
