-- Purchases, buyers and revenue by month, home city and membership status, with every subtotal.
WITH cities AS (
    SELECT user_id,
           MIN(NULLIF(lower(regexp_replace(city, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')), '')) AS city
    FROM app_users GROUP BY user_id
), prices AS (
    SELECT product_id, SUM(price) AS price FROM menu_products GROUP BY product_id
), lines AS (
    SELECT CAST(DATE_TRUNC('month', p.order_date) AS DATE) AS month, c.city, p.user_id, m.price,
           CASE WHEN EXISTS (SELECT 1 FROM gold_members g WHERE g.user_id = p.user_id AND g.member_since <= p.order_date)
                THEN 'member' ELSE 'non_member' END AS status
    FROM purchases p LEFT JOIN prices m USING (product_id) LEFT JOIN cities c USING (user_id)
    WHERE p.order_date IS NOT NULL
)
SELECT CONCAT_WS(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(city) = 0 THEN 'city' END,
                 CASE WHEN GROUPING(status) = 0 THEN 'status' END) AS level,
       month, city, status, COUNT(*) AS purchase_rows, COUNT(DISTINCT user_id) AS buyers,
       CAST(COALESCE(SUM(price), 0) AS BIGINT) AS revenue
FROM lines GROUP BY CUBE (month, city, status)
