-- Units of every order and their value at the list prices of its day.
WITH periods AS (
    SELECT product_id, valid_from, price,
           LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_until
    FROM (SELECT DISTINCT product_id, valid_from, price FROM price_history)
)
SELECT o.order_id, o.user_id, o.order_date,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.quantity * h.price), 0) AS BIGINT) AS order_value
FROM app_orders o
LEFT JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN periods h
  ON h.product_id = l.product_id AND o.order_date >= h.valid_from
 AND (h.valid_until IS NULL OR o.order_date < h.valid_until)
GROUP BY o.order_id, o.user_id, o.order_date
