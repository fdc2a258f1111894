SELECT * EXCLUDE (fetched_utc, place)
FROM ${shared/message_listings}
QUALIFY row_number() OVER (PARTITION BY mailbox_id, message_id
                           ORDER BY fetched_utc DESC, page_id DESC, place DESC) = 1
