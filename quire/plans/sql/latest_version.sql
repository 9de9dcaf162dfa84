SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, extracted_at DESC) AS rn
  FROM book_orders)
WHERE rn = 1
