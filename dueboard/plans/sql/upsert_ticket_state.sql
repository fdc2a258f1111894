SELECT mailbox_id, ticket_id, first_seen, as_of AS last_seen, queue, order_status, region,
       technician, group_id, deadline, next_as_of IS NULL AS is_open
FROM ${shared/last_sightings} JOIN ${shared/calendar} USING (mailbox_id, as_of)
