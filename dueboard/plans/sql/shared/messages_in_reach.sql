SELECT run_id, mailbox_id, message_id, received_utc, subject, sender
FROM report_runs JOIN ${read_messages} USING (mailbox_id)
WHERE has_attachments AND received_utc BETWEEN started_utc - INTERVAL 24 HOUR AND started_utc
