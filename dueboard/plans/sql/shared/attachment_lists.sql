-- Every readable attachment page, once, and whether it is its message's last.
WITH pages AS (
    SELECT DISTINCT mailbox_id, message_id, page_id, fetched_utc,
           try_cast(body AS JSON) -> 'value' AS list
    FROM attachment_pages
)
SELECT *, row_number() OVER (PARTITION BY mailbox_id, message_id
                             ORDER BY fetched_utc DESC, page_id DESC) = 1 AS is_current
FROM pages
WHERE json_type(list) = 'ARRAY'
