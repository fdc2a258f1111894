WITH files AS (
    SELECT *, regexp_replace(content_text, '[ \t\r\n]', '', 'g') AS packed
    FROM ${shared/attachment_entries} LEFT JOIN stored_downloads ON url = download_url
    WHERE is_current AND is_file
), judged AS (
    SELECT *, CASE WHEN content_text = '' THEN if(content IS NULL, 'needs_fetch', 'downloaded')
                   WHEN regexp_full_match(packed, '([A-Za-z0-9+/]{4})*'
                                          || '([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?')
                   THEN 'inline' ELSE 'bad_payload' END AS status
    FROM files
), recovered AS (
    SELECT *, CASE status WHEN 'downloaded' THEN content
                   WHEN 'inline' THEN from_base64(packed || repeat('=', -length(packed) & 3))
              END AS bytes
    FROM judged
)
SELECT mailbox_id, message_id, list_pos, status, octet_length(bytes) AS size_bytes,
       sha256(bytes) AS sha256, download_url
FROM recovered
