WITH days AS (
    SELECT * FROM ${shared/days} JOIN ${summary_kpis} USING (mailbox_id, as_of)
)
SELECT d.mailbox_id, d.report_date, d.open_count, d.due_today_count,
       d.open_count - max(e.open_count) FILTER (e.report_date = d.report_date - 1) AS day_change,
       d.open_count - max(e.open_count) FILTER (e.report_date = d.report_date - 7) AS week_change,
       avg(e.open_count) FILTER (e.report_date > d.report_date - 7) AS open_mean_7d,
       (count(*) FILTER (e.report_date > d.report_date - 7))::INT AS days_in_mean
FROM days d JOIN days e ON e.mailbox_id = d.mailbox_id AND e.report_date <= d.report_date
GROUP BY d.mailbox_id, d.report_date, d.open_count, d.due_today_count
