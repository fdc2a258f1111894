SELECT mailbox_id, as_of, region, technician,
       count(*) FILTER (level3 AND group_id IS NULL) AS standalone_rows,
       count(group_id) FILTER (level3) AS linked_rows, count(*) FILTER (NOT level3) AS other_rows,
       count(*) AS total,
       count(*) / sum(count(*)) OVER (PARTITION BY mailbox_id, as_of, region) AS region_share
FROM ${shared/rows}
WHERE active AND assigned
GROUP BY mailbox_id, as_of, region, technician
