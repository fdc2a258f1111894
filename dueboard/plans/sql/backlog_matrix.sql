WITH details AS (
    SELECT mailbox_id, as_of, region, technician,
           count(*) FILTER (deadline < as_of) AS breached,
           count(*) FILTER (deadline > as_of AND deadline <= cutoff) AS due_soon,
           count(*) FILTER (deadline > cutoff) AS on_track, count(*) AS total
    FROM ${shared/rows}
    WHERE level3 AND group_id IS NULL AND assigned AND deadline <> as_of
    GROUP BY ALL
), lines AS (
    SELECT 1 AS depth, * FROM details
    UNION ALL
    SELECT 2, mailbox_id, as_of, region, '', sum(breached), sum(due_soon), sum(on_track), sum(total)
    FROM details GROUP BY mailbox_id, as_of, region
    UNION ALL
    SELECT 3, mailbox_id, as_of, NULL, '', sum(breached), sum(due_soon), sum(on_track), sum(total)
    FROM ${shared/calendar} LEFT JOIN details USING (mailbox_id, as_of) GROUP BY mailbox_id, as_of
)
SELECT mailbox_id, as_of,
       row_number() OVER (PARTITION BY mailbox_id, as_of
                          ORDER BY region NULLS LAST, depth, total DESC, technician)::INT
           AS report_row,
       ['detail', 'subtotal', 'grand'][depth] AS row_kind,
       [region, region || ' - Вкупно', 'ВКУПНО'][depth] AS region, technician,
       coalesce(breached, 0)::BIGINT AS breached, coalesce(due_soon, 0)::BIGINT AS due_soon,
       coalesce(on_track, 0)::BIGINT AS on_track, coalesce(total, 0)::BIGINT AS total
FROM lines
