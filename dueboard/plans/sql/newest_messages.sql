SELECT run_id,
       row_number() OVER (PARTITION BY run_id
                          ORDER BY received_utc DESC, message_id DESC)::INT AS recency_rank,
       message_id, received_utc, subject, sender
FROM ${shared/messages_in_reach}
QUALIFY recency_rank <= 10
