WITH figures AS (
    SELECT mailbox_id, as_of::DATE AS report_date, as_of, figure, value
    FROM ${summary_kpis}
    UNPIVOT (value FOR figure IN (open_count, due_today_count, due_soon_count, group_due_count))
)
SELECT mailbox_id, report_date, figure, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
       first(value ORDER BY as_of) AS first_value, last(value ORDER BY as_of) AS last_value
FROM figures
GROUP BY mailbox_id, report_date, figure
HAVING first_value <> last_value
