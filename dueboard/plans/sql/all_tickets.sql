SELECT mailbox_id, as_of, row_no, ticket_id, line_id, ticket_status, reported_at, category,
       group_id, group_class, region, last_remark, technician, order_status, queue, deadline,
       sla_status
FROM ${shared/rows}
