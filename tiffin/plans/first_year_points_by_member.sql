-- First-year purchase count and flat points (0.5 per rupee) of each member.
SELECT p.user_id,
       CAST(COUNT(*) AS BIGINT) AS purchase_count,
       CAST(SUM(CAST(m.price AS DECIMAL(20,0)) * CAST(0.5 AS DECIMAL(1,1))) AS DECIMAL(38,1)) AS total_points
FROM purchases p
JOIN gold_members g
  ON p.user_id = g.user_id
 AND p.order_date >= g.member_since
 AND p.order_date <= CAST(g.member_since + INTERVAL 12 MONTH AS DATE)
JOIN menu_products m ON m.product_id = p.product_id
GROUP BY p.user_id
