SELECT mailbox_id, message_id, min(list_pos) AS list_pos, arg_min(name, list_pos) AS name,
       count(*) AS spreadsheets
FROM ${shared/attachment_entries}
WHERE is_current AND is_spreadsheet
GROUP BY ALL
