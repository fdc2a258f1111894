WITH stays AS (
    SELECT mailbox_id, ticket_id, as_of, queue AS to_queue,
           lag(queue) OVER (PARTITION BY mailbox_id, ticket_id ORDER BY as_of) AS from_queue
    FROM ${shared/sightings}
    WHERE queue IS NOT NULL
    QUALIFY from_queue IS DISTINCT FROM queue
), handoffs AS (
    SELECT *, epoch(as_of - lag(as_of) OVER (PARTITION BY mailbox_id, ticket_id ORDER BY as_of))
              / 3600 AS wait,
           row_number() OVER (PARTITION BY mailbox_id, ticket_id, to_queue ORDER BY as_of) AS visit
    FROM stays
)
SELECT mailbox_id, from_queue, to_queue, count(*) AS handoffs, count(DISTINCT ticket_id) AS tickets,
       count(*) FILTER (visit > 1) AS bounces, avg(wait) AS mean_wait_hours
FROM handoffs
WHERE from_queue IS NOT NULL
GROUP BY mailbox_id, from_queue, to_queue
