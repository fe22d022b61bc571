-- Contacts that re-enter a person, the contact to keep and the records that must move.
WITH people AS (
    SELECT contact_id,
           lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
           lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l,
           lower(regexp_replace(birth_date, '^\s+|\s+$', '', 'g')) AS b
    FROM contacts
),
kept AS (
    SELECT contact_id, min(contact_id) OVER (PARTITION BY f, l, b) AS keep_id
    FROM people
    WHERE f <> '' AND l <> '' AND b <> ''
)
SELECT contact_id, keep_id,
       (SELECT count(*) FROM intake_results r WHERE r.contact_id = k.contact_id) AS results,
       (SELECT count(*) FROM interactions i WHERE i.contact_id = k.contact_id) AS interactions
FROM kept k
WHERE contact_id <> keep_id
