-- Spend per customer as maintained from the purchase stream: equal to the batch spend.
SELECT p.user_id, CAST(SUM(m.price) AS BIGINT) AS total_amount
FROM purchases p
JOIN menu_products m ON p.product_id = m.product_id
GROUP BY p.user_id
