-- Distinct visit days per customer as maintained from the purchase stream.
SELECT user_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS visit_days
FROM purchases
GROUP BY user_id
