WITH faults AS (
    SELECT DISTINCT mailbox_id, ticket_id, reported
    FROM ${shared/rows}
    WHERE ticket_id IS NOT NULL AND reported IS NOT NULL
)
SELECT mailbox_id, reported::DATE + to_hours(hour(reported) // 6 * 6 - back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(*) AS faults
FROM faults, unnest([0, 6, 12, 18]) b(back)
GROUP BY mailbox_id, window_start
