-- Each ticket's latest sighting.
SELECT *, min(as_of) OVER ticket AS first_seen
FROM ${shared/sightings}
WINDOW ticket AS (PARTITION BY mailbox_id, ticket_id)
QUALIFY as_of = max(as_of) OVER ticket
