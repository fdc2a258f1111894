WITH listed AS (
    SELECT DISTINCT mailbox_id, as_of, ticket_id FROM ticket_rows WHERE ticket_id IS NOT NULL
), spans AS (
    SELECT mailbox_id, ticket_id, min(as_of) AS first_seen, max(as_of) AS last_seen
    FROM listed GROUP BY ALL
)
SELECT c.mailbox_id, c.as_of, count(*) AS expected, count(*) - count(here.ticket_id) AS missing,
       missing / expected AS missing_share
FROM ${shared/calendar} c
JOIN spans s ON s.mailbox_id = c.mailbox_id AND first_seen < c.as_of AND c.as_of < last_seen
LEFT JOIN listed here
  ON here.mailbox_id = c.mailbox_id AND here.as_of = c.as_of AND here.ticket_id = s.ticket_id
GROUP BY c.mailbox_id, c.as_of
HAVING missing >= 3 AND missing_share >= 0.2
