SELECT mailbox_id, report_date, region, count(*) AS breached,
       count(*) FILTER (late < 24) AS under_1d,
       count(*) FILTER (late >= 24 AND late < 72) AS from_1d,
       count(*) FILTER (late >= 72 AND late < 168) AS from_3d,
       count(*) FILTER (late >= 168) AS from_7d,
       median(late) AS median_hours, max(late) AS max_hours
FROM (SELECT *, epoch(as_of - deadline) / 3600 AS late FROM ${shared/daily_rows})
WHERE level3 AND region IS NOT NULL AND deadline < as_of
GROUP BY mailbox_id, report_date, region
