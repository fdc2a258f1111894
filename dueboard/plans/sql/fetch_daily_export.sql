WITH fetched AS (
    SELECT run_id, mailbox_id, as_of::DATE AS report_date,
           if(p.status IN ('bad_payload', 'needs_fetch'), p.status, i.status) AS status,
           message_id, name AS attachment_name, size_bytes, sha256, as_of
    FROM report_runs
    JOIN ${intake_status} i USING (run_id, mailbox_id)
    LEFT JOIN ${latest_match} USING (run_id, mailbox_id)
    LEFT JOIN ${first_spreadsheet} USING (mailbox_id, message_id)
    LEFT JOIN ${decode_payloads} p USING (mailbox_id, message_id, list_pos)
)
SELECT * EXCLUDE (as_of),
       status = 'ok' AND row_number() OVER (PARTITION BY mailbox_id, report_date, status
                                            ORDER BY as_of DESC, run_id DESC) = 1 AS landed
FROM fetched
