WITH span AS (
    SELECT min(as_of::DATE) AS first_day, max(as_of::DATE) AS last_day FROM ticket_rows
), expected AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS report_date
    FROM span, (SELECT mailbox_id FROM mailboxes UNION SELECT mailbox_id FROM ticket_rows)
), missing AS (
    SELECT *, report_date - row_number() OVER (PARTITION BY mailbox_id ORDER BY report_date)::INT
              AS island
    FROM expected ANTI JOIN ${shared/days} USING (mailbox_id, report_date)
)
SELECT mailbox_id, min(report_date) AS gap_start, max(report_date) AS gap_end,
       count(*)::INT AS missing_days,
       CASE WHEN gap_start = first_day AND gap_end = last_day THEN 'never'
            WHEN gap_start = first_day THEN 'not_started'
            WHEN gap_end = last_day THEN 'silent' ELSE 'gap' END AS kind
FROM missing
GROUP BY mailbox_id, island, first_day, last_day
