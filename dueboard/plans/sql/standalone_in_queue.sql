SELECT mailbox_id, as_of, row_no, ticket_id, line_id, category, classification, region, last_remark
FROM ticket_rows
WHERE queue = 'CSOD' AND order_status IS DISTINCT FROM 'ОТКАЖАН' AND group_id IS NULL
