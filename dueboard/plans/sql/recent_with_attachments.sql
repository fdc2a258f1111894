SELECT mailbox_id, message_id, received_utc, subject, sender, count(*) AS runs
FROM ${shared/messages_in_reach}
GROUP BY ALL
