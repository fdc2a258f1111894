WITH counted AS (
    SELECT mailbox_id, message_id, received_utc,
           (SELECT count(*) FROM ${shared/messages_in_reach} r
            WHERE r.mailbox_id = m.mailbox_id AND r.message_id = m.message_id) AS eligible_runs,
           (SELECT count(*) FROM ${shared/examined_matches} r
            WHERE r.mailbox_id = m.mailbox_id AND r.message_id = m.message_id) AS examined_runs,
           (SELECT count(*) FROM ${latest_match} r
            WHERE r.mailbox_id = m.mailbox_id AND r.message_id = m.message_id) AS chosen_runs
    FROM ${match_messages} m
)
SELECT *, CASE WHEN chosen_runs > 0 THEN 'chosen' WHEN examined_runs > 0 THEN 'superseded'
               WHEN eligible_runs > 0 THEN 'hidden_by_limit' ELSE 'no_run' END AS outcome
FROM counted
