WITH moves AS (
    SELECT *, lag(deadline) OVER (PARTITION BY mailbox_id, ticket_id ORDER BY as_of) AS old_deadline
    FROM ${shared/sightings}
    WHERE deadline IS NOT NULL
)
SELECT mailbox_id, ticket_id, as_of,
       row_number() OVER (PARTITION BY mailbox_id, ticket_id ORDER BY as_of)::INT AS change_no,
       old_deadline, deadline AS new_deadline, epoch(deadline - old_deadline) / 3600 AS shift_hours,
       old_deadline <= as_of AND as_of < deadline AS hides_breach, technician
FROM moves
WHERE old_deadline <> deadline
