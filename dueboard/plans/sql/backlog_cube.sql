SELECT report_date, grouping(region, queue, category)::INT AS rolled_up, region, queue, category,
       count(*) AS open_rows, count(*) FILTER (deadline <= as_of) AS overdue_rows,
       count(DISTINCT mailbox_id) AS mailbox_count
FROM ${shared/daily_rows}
WHERE active
GROUP BY report_date, CUBE (region, queue, category)
