-- Points each customer earned, spent and still holds.
WITH earned AS (
    SELECT p.user_id,
           COALESCE(SUM(CASE WHEN r.spend_per_point <> 0 THEN CAST(FLOOR(CAST(m.price AS HUGEINT) * 200000000
               / CAST(r.spend_per_point * 10000 AS BIGINT) / 2 + 0.5) AS HUGEINT) END), 0) AS units
    FROM purchases p JOIN menu_products m USING (product_id) LEFT JOIN point_rules r USING (product_id)
    WHERE p.user_id IS NOT NULL
    GROUP BY ALL
), spent AS (
    SELECT user_id, SUM(COALESCE(points, 0)) AS points
    FROM (SELECT DISTINCT redemption_id, user_id, points FROM redemptions)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id,
       CAST(CAST(COALESCE(e.units, 0) AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS earned_points,
       CAST(COALESCE(s.points, 0) AS BIGINT) AS redeemed_points,
       CAST(CAST(COALESCE(e.units, 0) - COALESCE(s.points, 0) * 10000 AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS balance
FROM earned e FULL JOIN spent s USING (user_id)
