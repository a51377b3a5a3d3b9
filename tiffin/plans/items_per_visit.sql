-- Average and largest number of items per visit day of each customer.
WITH d AS (
    SELECT user_id, order_date, COUNT(*) AS items
    FROM purchases
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id,
       CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(SUM(items) AS BIGINT) AS purchase_rows,
       CAST(SUM(items) AS DOUBLE) / COUNT(*) AS avg_items_per_visit,
       CAST(MAX(items) AS BIGINT) AS max_items_per_visit
FROM d
GROUP BY user_id
