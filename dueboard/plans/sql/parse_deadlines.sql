SELECT deadline_text, deadline, count(*) AS row_count
FROM ${shared/rows}
WHERE deadline_text IS NOT NULL
GROUP BY ALL
