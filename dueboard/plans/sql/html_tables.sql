WITH headers(table_name, texts) AS (
    VALUES ('backlog_matrix', ['Име на регион', 'Техничар', 'Веќе пробиена', 'Пробиена утре 4PM',
                               'Тековна', 'Вкупно']),
           ('group_outages', ['Име на регион', 'Групна Kласификација', 'Вкупно']),
           ('queue_breakdown', ['Класификација', 'Вкупно'])
), lines AS (
    SELECT *, ['<td style="padding:4px;">'
               || replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>'
               FOR cell IN [region, technician, group_class, classification, breached::TEXT,
                            due_soon::TEXT, on_track::TEXT, total::TEXT]
               IF cell IS NOT NULL] AS cells
    FROM ${stacked_report_rows}
)
SELECT mailbox_id, as_of, table_name, count(*) AS row_count,
       '<table style="font-family: Aptos Narrow, Aptos, Calibri, Arial, sans-serif; font-size:10pt; border-collapse:collapse;" border="1"><tr>'
       || array_to_string(['<th style="padding:4px;">' || text || '</th>' FOR text IN texts], '')
       || '</tr>'
       || string_agg('<tr>' || array_to_string(cells, '') || '</tr>', '' ORDER BY report_row)
       || '</table>' AS html
FROM lines JOIN headers USING (table_name)
GROUP BY mailbox_id, as_of, table_name, texts
