-- Rows read, written and quarantined per loaded table: a keyed row is quarantined when its
-- key is NULL or occurs more than once in its table; purchases are written whole.
WITH keyed AS (
    SELECT 'app_users' AS table_name, COUNT(*) AS rows_read,
           COUNT(*) FILTER (WHERE user_id IS NULL OR user_id IN (
               SELECT user_id FROM app_users GROUP BY user_id HAVING COUNT(*) > 1)) AS rows_quarantined
    FROM app_users
    UNION ALL
    SELECT 'gold_members', COUNT(*),
           COUNT(*) FILTER (WHERE user_id IS NULL OR user_id IN (
               SELECT user_id FROM gold_members GROUP BY user_id HAVING COUNT(*) > 1))
    FROM gold_members
    UNION ALL
    SELECT 'menu_products', COUNT(*),
           COUNT(*) FILTER (WHERE product_id IS NULL OR product_id IN (
               SELECT product_id FROM menu_products GROUP BY product_id HAVING COUNT(*) > 1))
    FROM menu_products
    UNION ALL
    SELECT 'point_rules', COUNT(*),
           COUNT(*) FILTER (WHERE product_id IS NULL OR product_id IN (
               SELECT product_id FROM point_rules GROUP BY product_id HAVING COUNT(*) > 1))
    FROM point_rules
    UNION ALL
    SELECT 'purchases', COUNT(*), 0 FROM purchases
)
SELECT table_name,
       CAST(rows_read AS BIGINT) AS rows_read,
       CAST(rows_read - rows_quarantined AS BIGINT) AS rows_written,
       CAST(rows_quarantined AS BIGINT) AS rows_quarantined
FROM keyed
