WITH counts AS (
    SELECT mailbox_id, date_trunc('week', as_of)::DATE AS week_start, region, technician,
           count(DISTINCT ticket_id) AS overdue_tickets
    FROM ${shared/rows}
    WHERE level3 AND assigned AND ticket_id IS NOT NULL AND deadline <= as_of
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY mailbox_id, week_start
                       ORDER BY overdue_tickets DESC)::INT AS week_rank
FROM counts
QUALIFY week_rank <= 3
