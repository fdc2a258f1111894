WITH faults AS (
    SELECT *, lag(reported) OVER (PARTITION BY mailbox_id, region ORDER BY reported) AS previous
    FROM ${shared/first_sightings}
    ANTI JOIN (SELECT * FROM ${shared/sightings} WHERE group_id IS NOT NULL)
         USING (mailbox_id, ticket_id)
    WHERE region IS NOT NULL AND reported IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (reported > previous + INTERVAL 60 MINUTE)
              OVER (PARTITION BY mailbox_id, region ORDER BY reported) AS burst
    FROM faults
)
SELECT mailbox_id, region, min(reported) AS burst_start, max(reported) AS burst_end,
       count(*) AS ticket_count, count(DISTINCT line) AS line_count
FROM bursts
GROUP BY mailbox_id, region, burst
HAVING count(*) >= 5
