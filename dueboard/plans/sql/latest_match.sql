SELECT *
FROM ${shared/examined_matches}
QUALIFY recency_rank = min(recency_rank) OVER (PARTITION BY run_id)
