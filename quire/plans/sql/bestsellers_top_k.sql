q AS (
  SELECT date_trunc('month', order_timestamp AT TIME ZONE 'UTC')::DATE AS month, book_id,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM valid_lines GROUP BY 1, 2
)
SELECT month, CAST(rank AS INTEGER) AS rank, book_id, title, units FROM (
  SELECT q.*, row_number() OVER (PARTITION BY month ORDER BY units DESC, book_id ASC) AS rank
  FROM q) r
LEFT JOIN (SELECT book_id, title FROM cur_books) b USING (book_id)
WHERE rank <= 10
