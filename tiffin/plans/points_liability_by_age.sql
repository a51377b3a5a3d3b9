-- Points left of each month after redemptions have used up the oldest ones.
WITH earned AS (
    SELECT p.user_id, COALESCE(DATE_TRUNC('month', p.order_date), DATE '0001-01-01') AS month,
           SUM(CAST(FLOOR(CAST(GREATEST(m.price, 0) AS HUGEINT) * 200000000
               / CAST(r.spend_per_point * 10000 AS BIGINT) / 2 + 0.5) AS HUGEINT)) AS units
    FROM purchases p JOIN menu_products m USING (product_id) JOIN point_rules r USING (product_id)
    WHERE p.user_id IS NOT NULL AND r.spend_per_point <> 0 AND m.price > 0
    GROUP BY ALL
), spent AS (
    SELECT user_id, SUM(GREATEST(points, 0)) * 10000 AS units
    FROM (SELECT DISTINCT redemption_id, user_id, points FROM redemptions) GROUP BY user_id
), remaining AS (
    SELECT e.month, e.units, GREATEST(0, e.units - GREATEST(0, COALESCE(s.units, 0) - COALESCE(
               (SELECT SUM(o.units) FROM earned o WHERE o.user_id = e.user_id AND o.month < e.month), 0))) AS unused
    FROM earned e LEFT JOIN spent s USING (user_id)
), months AS (
    SELECT NULLIF(CAST(month AS DATE), DATE '0001-01-01') AS month, SUM(units) AS units, SUM(unused) AS unused,
           COUNT(*) FILTER (unused > 0) AS holders
    FROM remaining GROUP BY ALL
)
SELECT month, CAST(CAST(units AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS earned_points,
       CAST(CAST(unused AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS outstanding_points, holders,
       CAST(CAST((unused * 4 + 5) // 10 AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS outstanding_cashback
FROM months
