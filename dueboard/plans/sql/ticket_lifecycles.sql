WITH seen AS (
    SELECT *, snapshot_no - lag(snapshot_no) OVER (PARTITION BY mailbox_id, ticket_id
                                                   ORDER BY as_of) AS step
    FROM ${shared/sightings} JOIN ${shared/calendar} USING (mailbox_id, as_of)
)
SELECT mailbox_id, ticket_id, min(as_of) AS first_seen, max(as_of) AS last_seen,
       count(*) AS sightings, arg_max_null(next_as_of, as_of) AS cleared_at,
       count(*) FILTER (step > 1) AS reopenings,
       min(as_of) FILTER (deadline <= as_of) AS first_overdue_at,
       arg_min_null(queue, as_of) AS first_queue, arg_max_null(queue, as_of) AS last_queue
FROM seen
GROUP BY mailbox_id, ticket_id
