-- Mean and longest gap in days between consecutive visit days.
WITH d AS (
    SELECT DISTINCT user_id, order_date FROM purchases
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), g AS (
    SELECT user_id, order_date,
           order_date - LAG(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
    FROM d
)
SELECT user_id,
       CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(MAX(order_date) - MIN(order_date) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g
GROUP BY user_id
HAVING COUNT(*) >= 2
