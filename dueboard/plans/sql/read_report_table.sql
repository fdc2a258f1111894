SELECT mailbox_id, report_date, report_row, as_of, row_kind, region, technician, total
FROM ${overdue_today} JOIN ${shared/days} USING (mailbox_id, as_of)
WHERE report_date = (SELECT max(as_of::DATE) FROM ticket_rows)
