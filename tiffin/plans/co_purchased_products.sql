-- Pairs of dishes held together by at least 5 customer-day baskets.
WITH b AS (
    SELECT DISTINCT user_id, order_date, product_id FROM purchases
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS user_days
FROM b x
JOIN b y ON x.user_id = y.user_id AND x.order_date = y.order_date AND x.product_id < y.product_id
GROUP BY 1, 2
HAVING COUNT(*) >= 5
