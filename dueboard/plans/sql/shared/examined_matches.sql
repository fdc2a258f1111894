-- The export messages among those that each run examines.
SELECT run_id, mailbox_id, message_id, received_utc, subject, recency_rank
FROM ${newest_messages}
JOIN report_runs USING (run_id)
SEMI JOIN ${match_messages} USING (mailbox_id, message_id)
