WITH details AS (
    SELECT mailbox_id, as_of, region, group_class, count(*) AS total
    FROM ${shared/rows}
    WHERE group_id IS NOT NULL AND region IS NOT NULL AND group_class IS NOT NULL
      AND deadline <= cutoff
    GROUP BY ALL
), lines AS (
    SELECT 1 AS depth, * FROM details
    UNION ALL
    SELECT 2, mailbox_id, as_of, region, '', sum(total)
    FROM details GROUP BY mailbox_id, as_of, region
    UNION ALL
    SELECT 3, mailbox_id, as_of, NULL, '', sum(total)
    FROM ${shared/calendar} LEFT JOIN details USING (mailbox_id, as_of) GROUP BY mailbox_id, as_of
)
SELECT mailbox_id, as_of,
       row_number() OVER (PARTITION BY mailbox_id, as_of
                          ORDER BY region NULLS LAST, depth, total DESC, group_class)::INT
           AS report_row,
       ['detail', 'subtotal', 'grand'][depth] AS row_kind,
       [region, region || ' - Вкупно', 'ВКУПНО'][depth] AS region, group_class,
       coalesce(total, 0)::BIGINT AS total
FROM lines
