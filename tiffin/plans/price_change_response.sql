-- Purchases of a dish in the 28 days before and the 28 days from each change of its list price.
WITH steps AS (
    SELECT product_id, valid_from, price,
           LAG(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price
    FROM (SELECT DISTINCT product_id, valid_from, price FROM price_history)
)
SELECT s.product_id, s.valid_from, s.old_price, s.price AS new_price,
       COUNT(*) FILTER (WHERE p.order_date < s.valid_from) AS purchases_before,
       COUNT(*) FILTER (WHERE p.order_date >= s.valid_from) AS purchases_after
FROM steps s
LEFT JOIN purchases p
  ON p.product_id = s.product_id AND p.order_date >= s.valid_from - 28 AND p.order_date < s.valid_from + 28
WHERE s.old_price <> s.price
GROUP BY ALL
