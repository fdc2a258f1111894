-- Every snapshot and its neighbours within the desk.
SELECT mailbox_id, as_of, row_number() OVER desk AS snapshot_no,
       lag(as_of) OVER desk AS previous_as_of, lead(as_of) OVER desk AS next_as_of
FROM (SELECT DISTINCT mailbox_id, as_of FROM ticket_rows)
WINDOW desk AS (PARTITION BY mailbox_id ORDER BY as_of)
