-- The 10 highest-spending customers, ties at the boundary kept.
WITH t AS (
    SELECT p.user_id, SUM(m.price) AS total_amount
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    WHERE p.user_id IS NOT NULL
    GROUP BY p.user_id
), r AS (
    SELECT *, RANK() OVER (ORDER BY total_amount DESC) AS rnk FROM t WHERE total_amount IS NOT NULL
)
SELECT user_id, CAST(total_amount AS BIGINT) AS total_amount, CAST(rnk AS BIGINT) AS rnk
FROM r WHERE rnk <= 10
