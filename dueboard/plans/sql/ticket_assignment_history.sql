WITH seen AS (
    SELECT *, snapshot_no - row_number() OVER (
                  PARTITION BY mailbox_id, ticket_id, queue, region, technician, order_status
                  ORDER BY as_of) AS island
    FROM ${shared/sightings} JOIN ${shared/calendar} USING (mailbox_id, as_of)
)
SELECT mailbox_id, ticket_id,
       row_number() OVER (PARTITION BY mailbox_id, ticket_id ORDER BY min(as_of))::INT
           AS version_no,
       queue, region, technician, order_status, min(as_of) AS valid_from,
       arg_max_null(next_as_of, as_of) AS valid_to, count(*) AS sightings
FROM seen
GROUP BY mailbox_id, ticket_id, queue, region, technician, order_status, island
