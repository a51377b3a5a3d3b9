-- Row, NULL and distinct counts of every column of the seven tables.
SELECT 'app_users' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_count
FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'signup_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(signup_date) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT signup_date) AS BIGINT) AS distinct_count
FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'city' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(city) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT city) AS BIGINT) AS distinct_count
FROM app_users
UNION ALL
SELECT 'gold_members' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_count
FROM gold_members
UNION ALL
SELECT 'gold_members' AS table_name, 'member_since' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(member_since) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT member_since) AS BIGINT) AS distinct_count
FROM gold_members
UNION ALL
SELECT 'menu_products' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_count
FROM menu_products
UNION ALL
SELECT 'menu_products' AS table_name, 'product_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_name) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT product_name) AS BIGINT) AS distinct_count
FROM menu_products
UNION ALL
SELECT 'menu_products' AS table_name, 'price' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(price) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT price) AS BIGINT) AS distinct_count
FROM menu_products
UNION ALL
SELECT 'point_rules' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_count
FROM point_rules
UNION ALL
SELECT 'point_rules' AS table_name, 'spend_per_point' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(spend_per_point) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT spend_per_point) AS BIGINT) AS distinct_count
FROM point_rules
UNION ALL
SELECT 'purchases' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_count
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(order_date) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS distinct_count
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_count
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'loaded_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(loaded_at) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT loaded_at) AS BIGINT) AS distinct_count
FROM purchases
UNION ALL
SELECT 'purchase_inserts' AS table_name, 'batch_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(batch_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS distinct_count
FROM purchase_inserts
UNION ALL
SELECT 'purchase_inserts' AS table_name, 'row_no' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(row_no) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT row_no) AS BIGINT) AS distinct_count
FROM purchase_inserts
UNION ALL
SELECT 'purchase_inserts' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_count
FROM purchase_inserts
UNION ALL
SELECT 'purchase_inserts' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(order_date) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS distinct_count
FROM purchase_inserts
UNION ALL
SELECT 'purchase_inserts' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_count
FROM purchase_inserts
UNION ALL
SELECT 'member_inserts' AS table_name, 'batch_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(batch_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS distinct_count
FROM member_inserts
UNION ALL
SELECT 'member_inserts' AS table_name, 'row_no' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(row_no) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT row_no) AS BIGINT) AS distinct_count
FROM member_inserts
UNION ALL
SELECT 'member_inserts' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_count
FROM member_inserts
UNION ALL
SELECT 'member_inserts' AS table_name, 'member_since' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(member_since) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT member_since) AS BIGINT) AS distinct_count
FROM member_inserts
