q AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_timestamp AT TIME ZONE 'UTC')::DATE AS month
  FROM valid_orders WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM q GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, q.month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM q JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size
