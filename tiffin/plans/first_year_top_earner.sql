-- The member who earned the most flat points in their first year, ties to the smaller id.
WITH t AS (
    SELECT p.user_id,
           SUM(CAST(m.price AS DECIMAL(20,0)) * CAST(0.5 AS DECIMAL(1,1))) AS total_points
    FROM purchases p
    JOIN gold_members g
      ON p.user_id = g.user_id
     AND p.order_date >= g.member_since
     AND p.order_date <= CAST(g.member_since + INTERVAL 12 MONTH AS DATE)
    JOIN menu_products m ON m.product_id = p.product_id
    GROUP BY p.user_id
)
SELECT user_id, CAST(total_points AS DECIMAL(38,1)) AS total_points
FROM t
WHERE total_points IS NOT NULL
ORDER BY total_points DESC, user_id ASC
LIMIT 1
