-- Monthly purchases, buyers and revenue split by membership on the order day.
WITH p AS (
    SELECT p.user_id,
           CAST(date_trunc('month', p.order_date) AS DATE) AS month,
           CASE WHEN EXISTS (SELECT 1 FROM gold_members g
                             WHERE g.user_id = p.user_id AND g.member_since <= p.order_date)
                THEN 'member' ELSE 'non_member' END AS status,
           (SELECT SUM(m.price) FROM menu_products m WHERE m.product_id = p.product_id) AS listed
    FROM purchases p
    WHERE p.order_date IS NOT NULL
)
SELECT month, status,
       CAST(COUNT(*) AS BIGINT) AS purchase_rows,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(COALESCE(SUM(listed), 0) AS BIGINT) AS revenue
FROM p
GROUP BY month, status
