WITH listed AS (
    SELECT mailbox_id, region, technician, report_date, count(*) AS total,
           report_date - row_number() OVER (PARTITION BY mailbox_id, region, technician
                                            ORDER BY report_date)::INT AS island
    FROM ${shared/daily_rows}
    WHERE level3 AND assigned AND deadline::DATE <= report_date
    GROUP BY mailbox_id, region, technician, report_date
), desks AS (
    SELECT mailbox_id, max(as_of::DATE) AS last_date FROM ticket_rows GROUP BY ALL
)
SELECT mailbox_id, region, technician, min(report_date) AS streak_start,
       max(report_date) AS streak_end, count(*)::INT AS streak_days, max(total) AS peak_total,
       max(report_date) = last_date AS ongoing
FROM listed JOIN desks USING (mailbox_id)
GROUP BY mailbox_id, region, technician, island, last_date
HAVING count(*) >= 3
