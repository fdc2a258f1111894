-- Each sighting of a daily snapshot (old) and the ticket's sighting on the next date (new).
WITH days AS ${shared/days},
sightings AS (
    SELECT * FROM ${shared/sightings} SEMI JOIN days USING (mailbox_id, as_of)
)
SELECT a.mailbox_id, a AS old, if(b.ticket_id IS NULL, NULL, b) AS new,
       d.as_of IS NOT NULL AS has_next_day
FROM sightings a
LEFT JOIN days d ON d.mailbox_id = a.mailbox_id AND d.report_date = a.report_date + 1
LEFT JOIN sightings b
       ON b.mailbox_id = a.mailbox_id AND b.ticket_id = a.ticket_id AND b.as_of = d.as_of
