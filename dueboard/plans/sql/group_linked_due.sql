SELECT *
FROM ${all_tickets}
WHERE group_id IS NOT NULL AND deadline <= as_of::DATE + INTERVAL 40 HOUR
