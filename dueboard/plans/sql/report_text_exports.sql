SELECT unnest(['csv', 'json']) AS file_format, mailbox_id, report_date,
       t.* EXCLUDE (mailbox_id, as_of)
FROM ${active_tickets} t JOIN ${shared/days} USING (mailbox_id, as_of)
