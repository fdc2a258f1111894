-- Each ticket's first row in each snapshot.
SELECT *
FROM ${shared/rows}
WHERE ticket_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY mailbox_id, as_of, ticket_id)
