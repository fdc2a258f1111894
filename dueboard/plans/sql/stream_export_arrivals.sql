WITH announcements AS (
    SELECT DISTINCT mailbox_id, message_id, received_utc
    FROM ${shared/message_listings} JOIN mailboxes USING (mailbox_id)
    WHERE has_attachments AND contains(lower(subject), 'otvoreniprecki')
      AND lower(sender) = lower(expected_sender)
)
SELECT mailbox_id, message_id, received_utc, page_id, arg_min(name, list_pos) AS attachment_name,
       floor(epoch(fetched_utc - received_utc))::BIGINT AS delay_seconds
FROM announcements JOIN ${shared/attachment_entries} USING (mailbox_id, message_id)
WHERE is_spreadsheet AND fetched_utc BETWEEN received_utc AND received_utc + INTERVAL 24 HOUR
GROUP BY mailbox_id, message_id, received_utc, page_id, fetched_utc
