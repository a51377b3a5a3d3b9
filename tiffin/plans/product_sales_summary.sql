-- Purchases, buyers and first and last order dates of every listed dish.
WITH ids AS (SELECT DISTINCT product_id FROM menu_products),
s AS (
    SELECT product_id, COUNT(*) AS purchase_rows, COUNT(DISTINCT user_id) AS buyers,
           MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
    FROM purchases
    GROUP BY product_id
)
SELECT i.product_id,
       CAST(COALESCE(s.purchase_rows, 0) AS BIGINT) AS purchase_rows,
       CAST(COALESCE(s.buyers, 0) AS BIGINT) AS buyers,
       s.first_order_date, s.last_order_date
FROM ids i
LEFT JOIN s ON s.product_id = i.product_id
