SELECT * FROM ${active_tickets} WHERE deadline::DATE <= as_of::DATE
