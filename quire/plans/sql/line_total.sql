SELECT order_item_id, order_id, book_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(12,2)) AS line_total,
       line_total AS given_line_total,
       CASE WHEN quantity * unit_price IS NOT NULL AND line_total IS NOT NULL
            THEN CAST(quantity * unit_price AS DECIMAL(12,2)) <> line_total END AS differs
FROM order_items
