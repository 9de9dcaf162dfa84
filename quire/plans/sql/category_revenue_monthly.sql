q AS (
  SELECT date_trunc('month', l.order_timestamp AT TIME ZONE 'UTC')::DATE AS month, b.category,
         l.order_id, l.customer_id, l.quantity, l.unit_price
  FROM valid_lines l LEFT JOIN (SELECT book_id, category FROM cur_books WHERE deleted_at IS NULL) b USING (book_id)
)
SELECT month, category, CAST(sum(quantity * unit_price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM q GROUP BY month, category
