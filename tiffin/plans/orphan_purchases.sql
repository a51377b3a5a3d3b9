-- Purchases naming a customer or dish found in no reference table, one row per reason.
SELECT user_id, order_date, product_id, loaded_at, 'unknown_user' AS reason
FROM purchases p
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = p.user_id)
UNION ALL
SELECT user_id, order_date, product_id, loaded_at, 'unknown_product' AS reason
FROM purchases p
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM menu_products m WHERE m.product_id = p.product_id)
