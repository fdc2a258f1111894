-- Each ticket's earliest sighting.
SELECT *
FROM ${shared/sightings}
QUALIFY as_of = min(as_of) OVER (PARTITION BY mailbox_id, ticket_id)
