WITH books AS (
    SELECT mailbox_id, try_cast(address_book AS JSON) AS book
    FROM mailboxes
    WHERE json_type(book) = 'OBJECT'
), entries AS (
    SELECT mailbox_id, entry.key AS alias, arg_max_null(entry.value ->> '$', entry.id) AS address
    FROM books, json_each(book) entry
    GROUP BY ALL
)
SELECT mailbox_id, list_pos, alias, address,
       CASE WHEN book IS NULL THEN 'no_book' WHEN address IS NULL THEN 'unknown_alias'
            ELSE 'resolved' END AS status
FROM subscriptions LEFT JOIN books USING (mailbox_id) LEFT JOIN entries USING (mailbox_id, alias)
