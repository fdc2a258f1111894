SELECT mailbox_id, as_of, table_name, report_row, row_kind, region, technician, group_class,
       classification, breached, due_soon, on_track, total
FROM (
    SELECT 'backlog_matrix' AS table_name, * FROM ${backlog_matrix}
    UNION ALL BY NAME SELECT 'group_outages' AS table_name, * FROM ${group_outages}
    UNION ALL BY NAME SELECT 'overdue_today' AS table_name, * FROM ${overdue_today}
    UNION ALL BY NAME SELECT 'queue_breakdown' AS table_name, * FROM ${queue_breakdown}
)
