q AS (
  SELECT customer_id, count(DISTINCT order_id) AS n FROM book_orders
  WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, coalesce(q.n, 0) AS order_count
FROM cur_customers c LEFT JOIN q USING (customer_id)
WHERE coalesce(q.n, 0) < 6
