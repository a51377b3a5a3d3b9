-- Purchases, buyers and list-price revenue per order day.
WITH p AS (
    SELECT p.*, (SELECT SUM(m.price) FROM menu_products m WHERE m.product_id = p.product_id) AS listed
    FROM purchases p
    WHERE p.order_date IS NOT NULL
)
SELECT order_date,
       CAST(COUNT(*) AS BIGINT) AS purchase_rows,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(COALESCE(SUM(listed), 0) AS BIGINT) AS revenue
FROM p
GROUP BY order_date
