WITH counts AS (
    SELECT mailbox_id, old.sla_status AS from_status,
           coalesce(new.sla_status, 'gone') AS to_status, count(*) AS moves
    FROM ${shared/next_day_moves}
    WHERE has_next_day
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY mailbox_id, from_status) AS share FROM counts
