SELECT mailbox_id, date_trunc('week', next_as_of)::DATE AS week_start, region, count(*) AS cleared,
       count(*) FILTER (deadline >= next_as_of) AS met,
       count(*) FILTER (deadline <= as_of) AS missed,
       count(*) FILTER (deadline > as_of AND deadline < next_as_of) AS unclear,
       count(*) FILTER (deadline IS NULL) AS undated, met / nullif(met + missed, 0) AS met_share
FROM ${shared/last_sightings} JOIN ${shared/calendar} USING (mailbox_id, as_of)
WHERE level3 AND region IS NOT NULL AND next_as_of IS NOT NULL
GROUP BY mailbox_id, week_start, region
