WITH lines AS (
    SELECT *, report_row - row_number() OVER (PARTITION BY mailbox_id, as_of, table_name, region
                                              ORDER BY report_row) AS island
    FROM ${stacked_report_rows}
    WHERE table_name <> 'queue_breakdown'
)
SELECT mailbox_id, as_of, table_name, report_row, region, min(report_row) OVER run AS run_start,
       max(report_row) OVER run AS run_end, (count(*) OVER run)::INT AS run_length,
       CASE WHEN report_row = min(report_row) OVER run THEN region END AS shown_label
FROM lines
WINDOW run AS (PARTITION BY mailbox_id, as_of, table_name, region, island)
