SELECT mailbox_id, message_id, list_pos, attachment_type, name,
       length(content_text) AS content_chars, download_url
FROM ${shared/attachment_entries}
WHERE is_current
