-- Share of each dish's buyers who bought it on two or more distinct days.
WITH b AS (
    SELECT product_id, user_id, COUNT(DISTINCT order_date) AS days
    FROM purchases
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT product_id,
       CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE days >= 2) AS BIGINT) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE days >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM b
GROUP BY product_id
