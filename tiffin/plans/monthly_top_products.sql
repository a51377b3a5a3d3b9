-- The most purchased dish or dishes of each calendar month.
WITH c AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id, COUNT(*) AS purchase_count
    FROM purchases
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, MAX(purchase_count) OVER (PARTITION BY month) AS best FROM c
)
SELECT month, product_id, CAST(purchase_count AS BIGINT) AS purchase_count
FROM r
WHERE purchase_count = best
