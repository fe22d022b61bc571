-- Calendar operations owed per event action: the area calendar with notice, the citywide one silently.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM form_submissions WHERE form = 'outreach_event') WHERE rn = 1
),
ch AS (
    SELECT submission_id, response_id, submitted_at, respondent_email, edit_url,
        (list_filter(answers, lambda x: x.question = 'Event Title'))[1].answer[1] AS title,
        (list_filter(answers, lambda x: x.question = 'Event Date'))[1].answer[1] AS event_date,
        (list_filter(answers, lambda x: x.question = 'Start Time'))[1].answer[1] AS start_time,
        (list_filter(answers, lambda x: x.question = 'Duration'))[1].answer[1] AS duration,
        (list_filter(answers, lambda x: x.question = 'Address'))[1].answer[1] AS address,
        (list_filter(answers, lambda x: x.question = 'ZIP Code'))[1].answer[1] AS zip_label,
        (list_filter(answers, lambda x: x.question = 'Event Description'))[1].answer[1] AS description,
        (list_filter(answers, lambda x: x.question = 'Event Status'))[1].answer[1] AS status,
        coalesce((list_filter(answers, lambda x: x.question = 'Staff Attending'))[1].answer, []) AS staff,
        coalesce((list_filter(answers, lambda x: x.question = 'Community Partners'))[1].answer, []) AS partners
    FROM s
),
timed AS (
    SELECT *, substr(zip_label, 1, 5) AS zip, trim(substr(zip_label, 9)) AS borough,
        timezone('America/New_York', submitted_at) AS local_sub,
        CASE WHEN regexp_full_match(event_date, '[0-9]{1,2}-[0-9]{1,2}') THEN CAST(split_part(event_date, '-', 1) AS INTEGER) END AS ev_month,
        CASE WHEN regexp_full_match(event_date, '[0-9]{1,2}-[0-9]{1,2}') THEN CAST(split_part(event_date, '-', 2) AS INTEGER) END AS ev_day,
        CASE WHEN regexp_matches(start_time, '^[0-9]{1,2}:[0-9]{2}') THEN CAST(split_part(start_time, ':', 1) AS INTEGER) END AS st_h,
        CASE WHEN regexp_matches(start_time, '^[0-9]{1,2}:[0-9]{2}') THEN CAST(split_part(start_time, ':', 2) AS INTEGER) END AS st_m,
        CASE WHEN regexp_matches(duration, '^[0-9]{1,2}:[0-9]{2}') THEN CAST(split_part(duration, ':', 1) AS INTEGER) END AS du_h,
        CASE WHEN regexp_matches(duration, '^[0-9]{1,2}:[0-9]{2}') THEN CAST(split_part(duration, ':', 2) AS INTEGER) END AS du_m
    FROM ch
),
starts AS (
    SELECT *, timezone('UTC', timezone('America/New_York', try_strptime(
        printf('%04d-%02d-%02d %02d:%02d', year(local_sub) + CASE WHEN ev_month < month(local_sub) THEN 1 ELSE 0 END,
               ev_month, ev_day, st_h, st_m), '%Y-%m-%d %H:%M'))) AS utc_start
    FROM timed
),
colors AS (
    SELECT value, CASE color WHEN 'Blue' THEN 7 WHEN 'Green' THEN 2 WHEN 'Yellow' THEN 5 WHEN 'Orange' THEN 6 WHEN 'Red' THEN 11 ELSE 1 END AS color_id
    FROM (
        SELECT value, arg_min(color, row_num) AS color FROM (
            SELECT row_num, cells[4] AS color, unnest(cells) AS value
            FROM (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet = 'zip_colors' AND row_num > 1)
        ) WHERE value IS NOT NULL GROUP BY value
    )
),
payload AS (
    SELECT st.*,
        strftime(utc_start, '%Y-%m-%dT%H:%M:%S.%gZ') AS start,
        strftime(utc_start + to_hours(du_h) + to_minutes(du_m), '%Y-%m-%dT%H:%M:%S.%gZ') AS "end",
        address || chr(10) || borough || ', NY ' || zip AS location,
        CAST(coalesce(c.color_id, 1) AS INTEGER) AS color_id,
        description || chr(10) || chr(10) || 'Event Status: Active' || chr(10) || chr(10) || 'Update Event: ' || chr(10) || edit_url AS event_description
    FROM starts st LEFT JOIN colors c ON c.value = st.zip_label
),
staff AS (
    SELECT cells[1] AS name, cells[3] AS email, row_num FROM (SELECT DISTINCT sheet, row_num, cells FROM sheet_rows WHERE sheet = 'staff' AND row_num > 1)
    WHERE cells[3] IS NOT NULL
),
named AS (
    SELECT DISTINCT submission_id, regexp_replace(regexp_replace(n, '\s{2,}', ' ', 'g'), '^\s+|\s+$', '', 'g') AS clean
    FROM (SELECT submission_id, unnest(staff) AS n FROM ch)
),
guest_items AS (
    SELECT submission_id, respondent_email AS email, 0 AS ord FROM ch
    UNION ALL
    SELECT n.submission_id, st.email, st.row_num FROM named n JOIN staff st ON st.name = n.clean
),
guests AS (
    SELECT ch.submission_id, list(g.email ORDER BY g.ord) FILTER (WHERE g.email IS NOT NULL) AS guests
    FROM ch LEFT JOIN (SELECT submission_id, email, min(ord) AS ord FROM guest_items GROUP BY ALL) g ON g.submission_id = ch.submission_id
    GROUP BY ch.submission_id
),
ordered AS (
    SELECT p.*, lag(status) OVER w AS prev_status, lag(borough) OVER w AS prev_borough
    FROM payload p WINDOW w AS (PARTITION BY response_id ORDER BY submitted_at, submission_id)
),
acts AS (
    SELECT *, CASE WHEN NOT coalesce(prev_status = 'Active', false) AND NOT coalesce(status = 'Active', false) THEN 'marker'
                   WHEN NOT coalesce(prev_status = 'Active', false) THEN 'insert'
                   WHEN NOT coalesce(status = 'Active', false) THEN 'delete'
                   WHEN borough IS DISTINCT FROM prev_borough THEN 'move' ELSE 'update' END AS action
    FROM ordered
),
bodies AS (
    SELECT *, CASE WHEN status = 'Active' THEN CAST(to_json({'summary': title, 'location': location, 'start': start, 'end': "end",
                                                            'color_id': color_id, 'description': event_description}) AS VARCHAR) END AS body
    FROM acts WHERE action IN ('insert', 'update', 'move', 'delete')
)
SELECT submission_id, CASE WHEN action = 'delete' THEN prev_borough ELSE borough END AS calendar,
       CASE WHEN action = 'move' THEN 'update' ELSE action END AS op, true AS notify, CASE WHEN action <> 'delete' THEN body END AS payload FROM bodies
UNION ALL
SELECT submission_id, 'citywide', CASE WHEN action = 'move' THEN 'update' ELSE action END, false, CASE WHEN action <> 'delete' THEN body END FROM bodies
UNION ALL
SELECT submission_id, prev_borough, 'move', false, NULL FROM bodies WHERE action = 'move'
