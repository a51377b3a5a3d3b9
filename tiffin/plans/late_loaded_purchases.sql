-- Purchases loaded at least 2 UTC days after their order date.
SELECT user_id, order_date, product_id, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS INTEGER) AS lag_days
FROM purchases
WHERE order_date IS NOT NULL
  AND CAST(timezone('UTC', loaded_at) AS DATE) - order_date >= 2
