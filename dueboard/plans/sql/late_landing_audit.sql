WITH starts AS (
    SELECT mailbox_id, as_of, min(landed_at) AS landed_at FROM ticket_rows GROUP BY ALL
)
SELECT mailbox_id, as_of, count(*) AS row_count, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, epoch(max(landed_at) - as_of) / 60 AS delay_minutes,
       count(*) FILTER (overtaken) AS overtaken_rows
FROM (
    SELECT *, landed_at > (SELECT min(s.landed_at) FROM starts s
                           WHERE s.mailbox_id = r.mailbox_id AND s.as_of > r.as_of) AS overtaken
    FROM ticket_rows r
)
GROUP BY mailbox_id, as_of
