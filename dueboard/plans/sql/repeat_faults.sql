WITH faults AS ${shared/first_sightings}
SELECT f.mailbox_id, f.ticket_id, f.line_id, f.reported AS reported_at, count(*) AS prior_faults,
       first(p.ticket_id ORDER BY p.reported DESC, p.ticket_id DESC) AS previous_ticket_id,
       epoch(f.reported - max(p.reported)) / 3600 AS hours_since
FROM faults f JOIN faults p USING (mailbox_id, line)
WHERE p.reported < f.reported AND p.reported >= f.reported - INTERVAL 720 HOUR
GROUP BY f.mailbox_id, f.ticket_id, f.line_id, f.reported
