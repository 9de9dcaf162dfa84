WITH
raw_books AS (
  SELECT book_id, isbn, title, author, category, publisher, publication_year, price, stock,
         description, created_at, updated_at, deleted_at, 'books' AS source_table,
         extracted_at AS ingestion_timestamp, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date
  FROM books
  WHERE book_id IS NOT NULL AND title IS NOT NULL AND author IS NOT NULL AND price IS NOT NULL
    AND stock IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
),
raw_customers AS (
  SELECT customer_id, first_name, last_name, email, phone, city, country, created_at, updated_at,
         deleted_at, 'customers' AS source_table, extracted_at AS ingestion_timestamp,
         CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date
  FROM customers
  WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND email IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
),
raw_orders AS (
  SELECT order_id, customer_id, order_status, total_amount, order_timestamp, created_at, updated_at,
         deleted_at, 'orders' AS source_table, extracted_at AS ingestion_timestamp,
         CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date
  FROM book_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
    AND total_amount IS NOT NULL AND order_timestamp IS NOT NULL AND created_at IS NOT NULL
    AND updated_at IS NOT NULL
),
raw_order_items AS (
  SELECT order_item_id, order_id, book_id, quantity, unit_price, line_total, created_at, updated_at,
         'order_items' AS source_table, extracted_at AS ingestion_timestamp,
         CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date
  FROM order_items
  WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND book_id IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND created_at IS NOT NULL
    AND updated_at IS NOT NULL AND quantity > 0 AND unit_price >= 0
),
cur_books AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY updated_at DESC, ingestion_timestamp DESC) AS rn
    FROM raw_books)
  WHERE rn = 1 AND isbn IS NOT NULL AND title IS NOT NULL AND author IS NOT NULL AND price > 0 AND stock >= 0
),
cur_customers AS (
  SELECT customer_id,
         array_to_string(list_transform(string_split(trim(first_name), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS first_name,
         array_to_string(list_transform(string_split(trim(last_name), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS last_name,
         lower(trim(email)) AS email, phone,
         array_to_string(list_transform(string_split(trim(city), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS city,
         array_to_string(list_transform(string_split(trim(country), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS country,
         created_at, updated_at, deleted_at, source_table, ingestion_timestamp, ingestion_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingestion_timestamp DESC) AS rn
    FROM raw_customers)
  WHERE rn = 1 AND length(lower(trim(email))) > 0
),
cur_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingestion_timestamp DESC) AS rn
    FROM raw_orders)
  WHERE rn = 1 AND total_amount >= 0 AND order_status IN ('paid', 'completed', 'shipped')
),
cur_order_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, book_id
                                 ORDER BY updated_at DESC, ingestion_timestamp DESC, order_item_id DESC,
                                          quantity DESC, unit_price DESC, line_total DESC NULLS LAST) AS rn
    FROM raw_order_items)
  WHERE rn = 1 AND quantity > 0 AND unit_price > 0
),
valid_orders AS (
  SELECT * FROM cur_orders WHERE deleted_at IS NULL AND order_status IN ('paid', 'completed', 'shipped')
),
valid_lines AS (
  SELECT i.order_item_id, i.order_id, i.book_id, i.quantity, i.unit_price, o.customer_id, o.order_timestamp
  FROM cur_order_items i JOIN valid_orders o USING (order_id)
)
