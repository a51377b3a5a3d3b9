-- Purchases per customer of the computed best-selling listed dish.
WITH best AS (
    SELECT p.product_id
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    GROUP BY p.product_id
    ORDER BY COUNT(*) DESC, p.product_id ASC
    LIMIT 1
)
SELECT user_id, CAST(COUNT(user_id) AS BIGINT) AS order_count
FROM purchases
WHERE product_id IN (SELECT product_id FROM best)
GROUP BY user_id
ORDER BY order_count DESC, user_id ASC
