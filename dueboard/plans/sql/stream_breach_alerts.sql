SELECT mailbox_id, ticket_id, deadline, as_of AS first_as_of, region, technician
FROM ${shared/rows}
WHERE level3 AND ticket_id IS NOT NULL AND deadline <= as_of
QUALIFY row_number() OVER (PARTITION BY mailbox_id, ticket_id, deadline ORDER BY as_of, row_no) = 1
