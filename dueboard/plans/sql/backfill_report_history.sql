WITH sizes AS (
    SELECT mailbox_id, report_date, as_of, count(*) AS all_rows,
           count(*) FILTER (level3) AS active_rows
    FROM ${shared/daily_rows}
    GROUP BY mailbox_id, report_date, as_of
)
SELECT mailbox_id, report_date, as_of, all_rows, active_rows,
       max(total) FILTER (table_name = 'backlog_matrix') AS backlog_total,
       max(total) FILTER (table_name = 'group_outages') AS group_total,
       max(total) FILTER (table_name = 'overdue_today') AS overdue_total,
       max(total) FILTER (table_name = 'queue_breakdown') AS csod_total
FROM sizes JOIN ${stacked_report_rows} USING (mailbox_id, as_of)
WHERE row_kind = 'grand'
GROUP BY mailbox_id, report_date, as_of, all_rows, active_rows
