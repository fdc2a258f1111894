WITH spellings AS (
    SELECT mailbox_id, field, spelling,
           upper(regexp_replace(spelling, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
               AS normal_form,
           count(*) AS row_count
    FROM ticket_rows
    UNPIVOT (spelling FOR field IN (region, technician, classification, queue, order_status))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (alike ORDER BY row_count DESC, spelling) AS usual_spelling
FROM spellings
WINDOW alike AS (PARTITION BY mailbox_id, field, normal_form)
QUALIFY count(*) OVER alike > 1
