-- The archive with parsed times and the conditions that most statements use.
SELECT r.* EXCLUDE (deadline), r.deadline AS deadline_text, d.moment AS deadline,
       p.moment AS reported, r.as_of::DATE AS report_date,
       r.as_of::DATE + INTERVAL 40 HOUR AS cutoff,
       r.order_status IS DISTINCT FROM 'ОТКАЖАН' AS active,
       active AND r.queue IS NOT DISTINCT FROM 'SSOD' AS level3,
       r.region IS NOT NULL AND r.technician IS NOT NULL AS assigned,
       nullif(r.line_id, '0000000') AS line,
       CASE WHEN d.moment IS NULL THEN 'unknown'
            WHEN d.moment <= r.as_of THEN 'overdue'
            WHEN d.moment::DATE = r.as_of::DATE + 1 AND d.moment <= cutoff
            THEN 'will be overdue tomorrow at 4'
            ELSE 'not overdue' END AS sla_status
FROM ticket_rows r
LEFT JOIN ${shared/times} d ON d.text = r.deadline
LEFT JOIN ${shared/times} p ON p.text = r.reported_at
