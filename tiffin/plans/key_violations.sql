-- NULL or repeated primary keys of the four keyed tables.
SELECT 'app_users' AS table_name, user_id AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM app_users GROUP BY user_id HAVING user_id IS NULL OR COUNT(*) >= 2
UNION ALL
SELECT 'gold_members', user_id, CAST(COUNT(*) AS BIGINT)
FROM gold_members GROUP BY user_id HAVING user_id IS NULL OR COUNT(*) >= 2
UNION ALL
SELECT 'menu_products', product_id, CAST(COUNT(*) AS BIGINT)
FROM menu_products GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) >= 2
UNION ALL
SELECT 'point_rules', product_id, CAST(COUNT(*) AS BIGINT)
FROM point_rules GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) >= 2
