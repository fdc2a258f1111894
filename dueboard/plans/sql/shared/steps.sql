-- Each ticket's sightings in a snapshot (new) and in the one before (old), as structs.
WITH calendar AS ${shared/calendar},
sightings AS ${shared/sightings},
earlier AS (
    SELECT mailbox_id, next_as_of AS as_of, ticket_id, s AS old
    FROM sightings s JOIN calendar USING (mailbox_id, as_of)
), later AS (
    SELECT mailbox_id, as_of, ticket_id, s AS new FROM sightings s
)
SELECT *
FROM calendar
LEFT JOIN (SELECT * FROM earlier FULL JOIN later USING (mailbox_id, as_of, ticket_id))
     USING (mailbox_id, as_of)
WHERE previous_as_of IS NOT NULL
