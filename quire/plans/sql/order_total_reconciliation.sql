q AS (
  SELECT order_id, count(*) AS line_count, sum(quantity * unit_price) AS s
  FROM cur_order_items GROUP BY order_id
)
SELECT o.order_id, o.total_amount AS header_total, coalesce(q.line_count, 0) AS line_count,
       CAST(coalesce(q.s, 0) AS DECIMAL(22,2)) AS lines_total,
       CAST(o.total_amount - coalesce(q.s, 0) AS DECIMAL(23,2)) AS difference,
       CASE WHEN coalesce(q.line_count, 0) = 0 THEN 'no_lines'
            WHEN o.total_amount - coalesce(q.s, 0) = 0 THEN 'match' ELSE 'mismatch' END AS outcome
FROM cur_orders o LEFT JOIN q USING (order_id)
