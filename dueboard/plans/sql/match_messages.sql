SELECT m.*
FROM ${read_messages} m JOIN mailboxes USING (mailbox_id)
WHERE contains(lower(subject), 'otvoreniprecki') AND lower(sender) = lower(expected_sender)
