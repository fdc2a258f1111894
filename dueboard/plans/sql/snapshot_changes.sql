SELECT mailbox_id, as_of, ticket_id, previous_as_of,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       [field FOR field IN [
           if(old.classification IS DISTINCT FROM new.classification, 'classification', NULL),
           if(old.deadline IS DISTINCT FROM new.deadline, 'deadline', NULL),
           if(old.group_id IS DISTINCT FROM new.group_id, 'group_id', NULL),
           if(old.order_status IS DISTINCT FROM new.order_status, 'order_status', NULL),
           if(old.queue IS DISTINCT FROM new.queue, 'queue', NULL),
           if(old.region IS DISTINCT FROM new.region, 'region', NULL),
           if(old.technician IS DISTINCT FROM new.technician, 'technician', NULL)
       ] IF field IS NOT NULL AND old IS NOT NULL AND new IS NOT NULL] AS changed_fields
FROM ${shared/steps}
WHERE ticket_id IS NOT NULL AND (change_kind <> 'changed' OR len(changed_fields) > 0)
