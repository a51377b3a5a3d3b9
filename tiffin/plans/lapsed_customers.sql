-- Customers whose last order is more than 180 days before 2021-12-31.
WITH l AS (
    SELECT user_id, MAX(order_date) AS last_order_date
    FROM purchases
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= DATE '2021-12-31'
    GROUP BY user_id
)
SELECT user_id, last_order_date, CAST(DATE '2021-12-31' - last_order_date AS INTEGER) AS days_since
FROM l
WHERE DATE '2021-12-31' - last_order_date > 180
