WITH totals AS (
    SELECT mailbox_id, as_of,
           arg_min(total, report_row) FILTER (table_name = 'group_outages') AS group_headline,
           arg_min(total, report_row) FILTER (table_name = 'queue_breakdown') AS csod_headline
    FROM ${stacked_report_rows}
    WHERE regexp_full_match(upper(coalesce(region, classification)),
                            '[\t-\r\x85\pZ]*ВКУПНО[\t-\r\x85\pZ]*')
    GROUP BY ALL
)
SELECT mailbox_id, as_of, open_count AS open_headline, group_headline, csod_headline
FROM ${summary_kpis} JOIN totals USING (mailbox_id, as_of)
