WITH details AS (
    SELECT mailbox_id, as_of, 'detail' AS row_kind, classification, count(*) AS total
    FROM ${shared/rows}
    WHERE queue = 'CSOD' AND active AND group_id IS NULL AND classification IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT * FROM details
    UNION ALL
    SELECT mailbox_id, as_of, 'grand', 'ВКУПНО', coalesce(sum(total), 0)
    FROM ${shared/calendar} LEFT JOIN details USING (mailbox_id, as_of) GROUP BY mailbox_id, as_of
)
SELECT mailbox_id, as_of,
       row_number() OVER (PARTITION BY mailbox_id, as_of
                          ORDER BY row_kind, total DESC, classification)::INT AS report_row,
       row_kind, classification, total::BIGINT AS total
FROM lines
