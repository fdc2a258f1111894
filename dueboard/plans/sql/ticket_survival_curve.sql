WITH counts AS (
    SELECT category, (coalesce(cleared_at, last_seen)::DATE - first_seen::DATE)::INT AS open_days,
           count(cleared_at) AS cleared, count(*) - count(cleared_at) AS censored
    FROM ${shared/first_sightings}
    JOIN ${shared/calendar} USING (mailbox_id, as_of)
    JOIN ${ticket_lifecycles} USING (mailbox_id, ticket_id)
    WHERE snapshot_no > 1 AND category IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT category, open_days,
           sum(cleared + censored) OVER (PARTITION BY category ORDER BY open_days DESC)::BIGINT
               AS at_risk,
           cleared, censored
    FROM counts
)
SELECT *, product(1 - cleared / at_risk) OVER (PARTITION BY category ORDER BY open_days) AS survival
FROM risks
