SELECT mailbox_id, as_of, row_no, region, technician,
       row_number() OVER (PARTITION BY mailbox_id, as_of, region, technician
                          ORDER BY deadline, row_no)::INT AS list_rank,
       ticket_id, deadline, cutoff,
       CASE WHEN deadline < as_of THEN 'breached' WHEN deadline > cutoff THEN 'on_track'
            WHEN deadline > as_of THEN 'due_soon' END AS bucket,
       epoch(deadline - as_of) / 3600 AS hours_left
FROM ${shared/rows}
WHERE level3 AND group_id IS NULL AND assigned AND deadline IS NOT NULL
