SELECT run_id, mailbox_id, report_date, sha256, first(run_id) OVER same_file AS first_run_id,
       (report_date - first(report_date) OVER same_file)::INT AS stale_days
FROM ${fetch_daily_export} JOIN report_runs USING (run_id, mailbox_id)
WHERE status = 'ok'
WINDOW same_file AS (PARTITION BY mailbox_id, sha256 ORDER BY as_of, run_id)
QUALIFY stale_days > 0
