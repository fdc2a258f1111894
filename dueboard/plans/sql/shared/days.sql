-- Each desk's latest snapshot of each date.
SELECT mailbox_id, as_of::DATE AS report_date, max(as_of) AS as_of
FROM ticket_rows
GROUP BY 1, 2
