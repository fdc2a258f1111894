SELECT mailbox_id, as_of, count(fate) AS open_count, count(*) FILTER (fate = 1) AS linked,
       count(*) FILTER (fate = 2) AS undated, count(*) FILTER (fate = 3) AS no_region,
       count(*) FILTER (fate = 4) AS no_technician, count(*) FILTER (fate = 5) AS due_at_as_of,
       count(*) FILTER (fate = 6) AS matrix_total
FROM (
    SELECT *, CASE WHEN NOT level3 THEN NULL WHEN group_id IS NOT NULL THEN 1
                   WHEN deadline IS NULL THEN 2 WHEN region IS NULL THEN 3
                   WHEN technician IS NULL THEN 4 WHEN deadline = as_of THEN 5 ELSE 6 END AS fate
    FROM ${shared/rows}
)
GROUP BY mailbox_id, as_of
