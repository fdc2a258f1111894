SELECT mailbox_id, region, as_of, sum(breached)::BIGINT AS breached,
       sum(due_soon)::BIGINT AS due_soon, sum(on_track)::BIGINT AS on_track
FROM ${backlog_matrix} JOIN ${shared/calendar} USING (mailbox_id, as_of)
WHERE row_kind = 'detail' AND next_as_of IS NULL
GROUP BY ALL
