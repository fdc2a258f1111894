SELECT mailbox_id, as_of, row_no, ticket_id,
       [reason FOR reason IN [
           if(ticket_id IS NULL, 'no_ticket_id', NULL),
           if(deadline_text IS NULL, 'no_deadline', NULL),
           if(deadline_text IS NOT NULL AND deadline IS NULL, 'bad_deadline', NULL),
           if(deadline < reported, 'due_before_reported', NULL),
           if(queue IS NULL, 'no_queue', NULL),
           if(region IS NULL, 'no_region', NULL),
           if(technician IS NULL AND level3, 'no_technician', NULL),
           if(replace(group_id, ' ', '') = '', 'blank_group', NULL),
           if(group_id IS NOT NULL AND group_class IS NULL, 'no_group_class', NULL)
       ] IF reason IS NOT NULL] AS reasons
FROM ${shared/rows}
WHERE len(reasons) > 0
