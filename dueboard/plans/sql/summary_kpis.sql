WITH counts AS (
    SELECT mailbox_id, as_of, count(*) FILTER (level3) AS open_count,
           count(*) FILTER (level3 AND deadline::DATE <= report_date) AS due_today_count,
           count(*) FILTER (level3 AND group_id IS NULL AND assigned
                            AND deadline > as_of AND deadline <= cutoff) AS due_soon_count,
           count(*) FILTER (group_id IS NOT NULL AND region IS NOT NULL
                            AND group_class IS NOT NULL AND deadline <= cutoff) AS group_due_count
    FROM ${shared/rows}
    GROUP BY mailbox_id, as_of
)
SELECT *, round_even(due_soon_count / nullif(due_soon_count + group_due_count, 0) * 100 * 100, 0)
          / 100 AS standalone_share
FROM counts
