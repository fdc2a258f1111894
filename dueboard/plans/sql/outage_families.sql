WITH RECURSIVE hits AS (
    SELECT DISTINCT mailbox_id, group_id, nullif(line_id, '0000000') AS line
    FROM ticket_rows
    WHERE group_id IS NOT NULL
), related AS (
    SELECT DISTINCT mailbox_id, a.group_id AS reached, b.group_id AS further
    FROM hits a JOIN hits b USING (mailbox_id, line)
), reach AS (
    SELECT mailbox_id, group_id, group_id AS reached FROM hits
    UNION
    SELECT mailbox_id, group_id, further FROM reach JOIN related USING (mailbox_id, reached)
)
SELECT r.mailbox_id, r.group_id, min(reached) AS family_id,
       count(DISTINCT reached) AS family_outages, count(DISTINCT line) AS family_lines
FROM reach r JOIN hits h ON h.mailbox_id = r.mailbox_id AND h.group_id = r.reached
GROUP BY r.mailbox_id, r.group_id
