-- Every purchase with the list price in force on its order day.
WITH periods AS (
    SELECT product_id, valid_from, price,
           LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_until
    FROM (SELECT DISTINCT product_id, valid_from, price FROM price_history)
)
SELECT p.user_id, p.order_date, p.product_id, p.loaded_at, h.price
FROM purchases p
LEFT JOIN periods h
  ON h.product_id = p.product_id AND p.order_date >= h.valid_from
 AND (h.valid_until IS NULL OR p.order_date < h.valid_until)
