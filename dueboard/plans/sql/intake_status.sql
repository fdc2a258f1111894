WITH seen AS (
    SELECT run_id, count(*) AS examined FROM ${newest_messages} GROUP BY run_id
), matched AS (
    SELECT run_id, count(*) AS matches FROM ${shared/examined_matches} GROUP BY run_id
), attached AS (
    SELECT run_id, count(*) AS attachments, count(*) FILTER (is_spreadsheet) AS spreadsheets
    FROM ${attachments_of}
    GROUP BY run_id
), counted AS (
    SELECT run_id, mailbox_id, coalesce(examined, 0) AS examined, coalesce(matches, 0) AS matches,
           coalesce(attachments, 0) AS attachments, coalesce(spreadsheets, 0) AS spreadsheets
    FROM report_runs
    LEFT JOIN seen USING (run_id) LEFT JOIN matched USING (run_id) LEFT JOIN attached USING (run_id)
)
SELECT run_id, mailbox_id,
       CASE 0 WHEN examined THEN 'no_recent' WHEN matches THEN 'no_match'
              WHEN attachments THEN 'no_attachments' WHEN spreadsheets THEN 'no_spreadsheet'
              ELSE 'ok' END AS status,
       examined, matches, attachments, spreadsheets
FROM counted
