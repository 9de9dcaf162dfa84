q AS (SELECT DISTINCT customer_id FROM book_orders WHERE customer_id IS NOT NULL)
SELECT c.customer_id, CAST(c.created_at AT TIME ZONE 'UTC' AS DATE) AS signup_date
FROM cur_customers c WHERE c.customer_id NOT IN (SELECT customer_id FROM q)
