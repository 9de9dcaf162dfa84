q AS (SELECT * FROM raw_orders)
SELECT * FROM q
