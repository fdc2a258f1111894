-- Every entry of every readable attachment page.
WITH entries AS (
    SELECT *, unnest(list::JSON[]) AS entry, generate_subscripts(list::JSON[], 1) AS place
    FROM ${shared/attachment_lists}
)
SELECT mailbox_id, message_id, page_id, fetched_utc, is_current, (place - 1)::INT AS list_pos,
       entry ->> '$."@odata.type"' AS attachment_type, coalesce(entry ->> 'name', '') AS name,
       coalesce(entry ->> 'contentBytes', '') AS content_text,
       entry ->> '$."@microsoft.graph.downloadUrl"' AS download_url,
       attachment_type = '#microsoft.graph.fileAttachment' AS is_file,
       is_file AND (lower(name) LIKE '%.xlsx' OR lower(name) LIKE '%.xls') AS is_spreadsheet
FROM entries
