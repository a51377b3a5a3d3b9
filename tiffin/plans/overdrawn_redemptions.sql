-- Redemptions of more points than the customer held at that moment.
WITH spent AS (
    SELECT DISTINCT redemption_id, user_id, redeemed_at, points FROM redemptions
    WHERE user_id IS NOT NULL AND points IS NOT NULL
), earned AS (
    SELECT p.user_id, p.order_date,
           SUM(CAST(FLOOR(CAST(m.price AS HUGEINT) * 200000000 / CAST(r.spend_per_point * 10000 AS BIGINT) / 2 + 0.5) AS HUGEINT)) AS units
    FROM purchases p JOIN menu_products m USING (product_id) JOIN point_rules r USING (product_id)
    WHERE r.spend_per_point <> 0 AND m.price IS NOT NULL AND p.order_date IS NOT NULL
    GROUP BY ALL
), gained AS (
    SELECT s.redemption_id, COALESCE(SUM(e.units), 0) AS units
    FROM spent s LEFT JOIN earned e ON e.user_id = s.user_id AND e.order_date <= CAST(s.redeemed_at AS DATE)
    GROUP BY ALL
), used AS (
    SELECT s.redemption_id, COALESCE(SUM(b.points), 0) AS points
    FROM spent s LEFT JOIN spent b
      ON b.user_id = s.user_id AND (b.redeemed_at, b.redemption_id) < (s.redeemed_at, s.redemption_id)
    GROUP BY ALL
)
SELECT s.redemption_id, s.user_id, s.redeemed_at, s.points,
       CAST(CAST(g.units - u.points * 10000 AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS available
FROM spent s JOIN gained g USING (redemption_id) JOIN used u USING (redemption_id)
WHERE s.points * 10000 > g.units - u.points * 10000
