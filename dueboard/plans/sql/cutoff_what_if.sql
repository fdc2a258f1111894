WITH scenarios AS (
    SELECT *, deadline <= report_date + days_ahead + to_hours(cutoff_hour) AS is_due
    FROM ${shared/daily_rows}, unnest([0, 1, 2, 3]) d(days_ahead),
         unnest([8, 16, 20]) h(cutoff_hour)
)
SELECT mailbox_id, report_date, days_ahead, cutoff_hour,
       count(*) FILTER (is_due AND level3 AND group_id IS NULL AND assigned AND deadline > as_of)
           AS due_soon_count,
       count(group_id || region || group_class) FILTER (is_due) AS group_due_count
FROM scenarios
GROUP BY mailbox_id, report_date, days_ahead, cutoff_hour
