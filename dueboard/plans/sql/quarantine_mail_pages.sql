WITH pages AS (
    SELECT 'message_pages' AS source, page_id, mailbox_id, fetched_utc, body FROM message_pages
    UNION ALL
    SELECT 'attachment_pages', page_id, mailbox_id, fetched_utc, body FROM attachment_pages
), replies AS (
    SELECT *, try_cast(body AS JSON) AS reply FROM pages
)
SELECT source, page_id, mailbox_id, fetched_utc,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (reply ->> 'error') IS NOT NULL THEN 'error_reply'
            ELSE 'no_list' END AS reason,
       reply ->> '$.error.code' AS error_code, count(*) AS copies
FROM replies
WHERE json_type(reply -> 'value') IS DISTINCT FROM 'ARRAY'
GROUP BY ALL
