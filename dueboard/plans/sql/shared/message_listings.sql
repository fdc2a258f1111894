-- Every entry with an id on a readable inbox page.
WITH pages AS (
    SELECT DISTINCT mailbox_id, page_id, fetched_utc, try_cast(body AS JSON) -> 'value' AS list
    FROM message_pages
), entries AS (
    SELECT *, unnest(list::JSON[]) AS entry, generate_subscripts(list::JSON[], 1) AS place
    FROM (SELECT * FROM pages WHERE json_type(list) = 'ARRAY')
)
SELECT mailbox_id, entry ->> 'id' AS message_id, page_id,
       try_strptime(entry ->> 'receivedDateTime', '%Y-%m-%dT%H:%M:%SZ') AS received_utc,
       coalesce(entry ->> 'subject', '') AS subject,
       coalesce(entry ->> '$.from.emailAddress.address', '') AS sender,
       coalesce((entry ->> 'hasAttachments') = 'true', false) AS has_attachments,
       fetched_utc, place
FROM entries
WHERE (entry ->> 'id') IS NOT NULL
