q AS (
  SELECT 'orders.customer_id' AS relation, order_id AS child_id, customer_id AS missing_value
  FROM cur_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cur_customers)
  UNION ALL
  SELECT 'order_items.order_id', order_item_id, order_id
  FROM cur_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cur_orders)
  UNION ALL
  SELECT 'order_items.book_id', order_item_id, book_id
  FROM cur_order_items WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM cur_books)
)
SELECT * FROM q
