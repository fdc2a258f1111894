SELECT mailbox_id, as_of, ticket_id, count(*) AS row_count, min(row_no) AS first_row_no,
       count(DISTINCT [line_id, ticket_status, col_d, reported_at, col_f, col_g, col_h, col_i,
                       category, col_k, col_l, group_id, group_class, col_o, classification, region,
                       last_remark, technician, order_status, queue, deadline_text]) AS variants,
       greatest(count(*) FILTER (level3) - 1, 0) AS surplus_open
FROM ${shared/rows}
WHERE ticket_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
