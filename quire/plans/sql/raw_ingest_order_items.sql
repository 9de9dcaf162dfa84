q AS (SELECT * FROM raw_order_items)
SELECT * FROM q
