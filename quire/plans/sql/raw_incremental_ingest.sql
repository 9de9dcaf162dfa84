q AS (
  SELECT 'books' AS entity, ingestion_date FROM raw_books
  UNION ALL SELECT 'customers', ingestion_date FROM raw_customers
  UNION ALL SELECT 'orders', ingestion_date FROM raw_orders
  UNION ALL SELECT 'order_items', ingestion_date FROM raw_order_items
)
SELECT entity, ingestion_date, count(*) AS rows FROM q GROUP BY entity, ingestion_date
