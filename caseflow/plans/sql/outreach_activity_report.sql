-- Events, cancellations, attendees and partners per month and area, by each response's latest change.
WITH changes AS (
    SELECT *, list_filter(answers, lambda x: x.question = 'Event Date')[1].answer[1] AS event_date,
           list_filter(answers, lambda x: x.question = 'ZIP Code')[1].answer[1] AS zip,
           list_filter(answers, lambda x: x.question = 'Event Status')[1].answer[1] AS status,
           list_filter(answers, lambda x: x.question = 'Estimated Attendees')[1].answer[1] AS attendees,
           list_filter(answers, lambda x: x.question = 'Community Partners')[1].answer AS partners,
           timezone('America/New_York', submitted_at::timestamptz) AS local_time
    FROM form_submissions
    WHERE form = 'outreach_event'
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC, submission_id DESC) = 1
),
dated AS (
    SELECT *, trim(substring(zip, 9)) AS area, try_cast(split_part(event_date, '-', 1) AS int) AS m,
           year(local_time) + CASE WHEN m < month(local_time) THEN 1 ELSE 0 END AS y
    FROM changes
    WHERE status IN ('Active', 'Canceled')
)
SELECT CASE WHEN m BETWEEN 1 AND 12 THEN make_date(y, m, 1) END AS month, area,
       count(*) FILTER (status = 'Active') AS events,
       count(*) FILTER (status = 'Canceled') AS canceled,
       coalesce(sum(CASE WHEN regexp_full_match(attendees, '[0-9]+') THEN attendees::bigint ELSE 0 END) FILTER (status = 'Active'), 0)::bigint AS attendees,
       len(list_distinct(coalesce(flatten(list(partners) FILTER (status = 'Active')), []))) AS partners
FROM dated
GROUP BY ALL
