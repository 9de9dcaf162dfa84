q AS (
  SELECT 'books' AS entity, (SELECT count(*) FROM books) AS rows_read, (SELECT count(*) FROM raw_books) AS rows_landed
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM raw_customers)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM book_orders), (SELECT count(*) FROM raw_orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM raw_order_items)
)
SELECT entity, rows_read, rows_landed, rows_read - rows_landed AS rows_dropped FROM q
