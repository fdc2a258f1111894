WITH counts AS (
    SELECT mailbox_id, report_date, region, count(*) AS open_rows
    FROM ${shared/daily_rows}
    WHERE level3 AND region IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, median(coalesce(e.open_rows, 0)) AS baseline, count(*)::INT AS baseline_days
FROM counts c
JOIN ${shared/days} d
  ON d.mailbox_id = c.mailbox_id AND c.report_date - d.report_date BETWEEN 1 AND 14
LEFT JOIN counts e
  ON e.mailbox_id = c.mailbox_id AND e.region = c.region AND e.report_date = d.report_date
GROUP BY c.mailbox_id, c.report_date, c.region, c.open_rows
HAVING baseline_days >= 7 AND c.open_rows >= 2 * baseline AND c.open_rows >= baseline + 5
