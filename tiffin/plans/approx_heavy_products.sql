-- Dishes taking at least 1% of purchases with a known dish, with their exact shares.
WITH c AS (
    SELECT product_id, COUNT(*) AS n FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, CAST(n AS DOUBLE) / SUM(n) OVER () AS share_estimate
FROM c
QUALIFY CAST(n AS DOUBLE) / SUM(n) OVER () >= 0.01
