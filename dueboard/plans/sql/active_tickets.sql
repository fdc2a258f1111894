SELECT * FROM ${all_tickets} WHERE queue = 'SSOD' AND order_status IS DISTINCT FROM 'ОТКАЖАН'
