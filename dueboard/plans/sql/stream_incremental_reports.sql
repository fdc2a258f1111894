SELECT mailbox_id, report_date, as_of, all_rows, open_count, due_today_count, due_soon_count,
       group_due_count, backlog_total, csod_total
FROM ${backfill_report_history} JOIN ${summary_kpis} USING (mailbox_id, as_of)
