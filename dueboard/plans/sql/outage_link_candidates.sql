WITH dated AS (
    SELECT * FROM ${shared/rows} WHERE reported IS NOT NULL
), outages AS (
    SELECT mailbox_id, as_of, region, group_id AS outage, min(reported) AS began,
           max(reported) AS ended, count(*) AS size
    FROM dated
    WHERE group_id IS NOT NULL
    GROUP BY ALL
)
SELECT mailbox_id, as_of, row_no, ticket_id, count(*) AS candidates,
       first(outage ORDER BY size DESC, outage) AS suggested_group_id, max(size) AS outage_rows
FROM dated JOIN outages USING (mailbox_id, as_of, region)
WHERE group_id IS NULL AND active AND reported BETWEEN began AND ended
GROUP BY mailbox_id, as_of, row_no, ticket_id
