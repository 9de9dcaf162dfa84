q AS (SELECT * FROM cur_orders)
SELECT * FROM q
