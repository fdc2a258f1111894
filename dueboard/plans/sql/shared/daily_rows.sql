-- The rows of the daily snapshots.
SELECT * FROM ${shared/rows} SEMI JOIN ${shared/days} USING (mailbox_id, as_of)
