q AS (SELECT order_id, sum(line_total) AS s FROM cur_order_items GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(q.s, 0) AS DECIMAL(22,2)) AS computed_total
FROM cur_orders o LEFT JOIN q USING (order_id)
