SELECT run_id, mailbox_id, message_id, list_pos, attachment_type, name,
       coalesce(is_spreadsheet, false) AS is_spreadsheet
FROM ${latest_match} JOIN ${shared/attachment_entries} USING (mailbox_id, message_id)
WHERE is_current
