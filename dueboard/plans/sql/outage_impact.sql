WITH linked AS (
    SELECT *, count(*) OVER (PARTITION BY mailbox_id, group_id, as_of) AS snapshot_rows,
           count(group_class) OVER (PARTITION BY mailbox_id, group_id, group_class) AS class_rows
    FROM ${shared/rows}
    WHERE group_id IS NOT NULL
)
SELECT mailbox_id, group_id, min(as_of) AS first_seen, max(as_of) AS last_seen,
       count(DISTINCT ticket_id) AS ticket_count, count(DISTINCT line) AS line_count,
       count(DISTINCT region) AS region_count,
       count(DISTINCT ticket_id) FILTER (deadline <= as_of) AS overdue_tickets,
       max(snapshot_rows) AS peak_rows,
       first(as_of ORDER BY snapshot_rows DESC, as_of) AS peak_as_of,
       first(group_class ORDER BY class_rows DESC, group_class) AS main_class
FROM linked
GROUP BY mailbox_id, group_id
