q AS (SELECT * FROM cur_books)
SELECT *, 'books' AS curated_entity, TIMESTAMPTZ '2025-01-01 03:00:00+00' AS curated_timestamp,
       DATE '2025-01-01' AS curated_date
FROM q
