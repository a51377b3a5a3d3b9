-- Spend, points earned and redeemed, and closing balance of each customer and month.
WITH joined AS (
    SELECT user_id, MIN(member_since) AS since FROM gold_members GROUP BY user_id
), entries AS (
    SELECT p.user_id, p.order_date AS day, COALESCE(m.price, 0) AS spend, 0 AS redeemed,
           COALESCE(CASE WHEN p.order_date BETWEEN j.since AND j.since + INTERVAL 1 YEAR THEN m.price * 5000
                WHEN r.spend_per_point <> 0 THEN CAST(FLOOR(CAST(m.price AS HUGEINT) * 200000000
               / CAST(r.spend_per_point * 10000 AS BIGINT) / 2 + 0.5) AS HUGEINT) END, 0) AS earned
    FROM purchases p JOIN menu_products m USING (product_id)
    LEFT JOIN point_rules r USING (product_id) LEFT JOIN joined j USING (user_id)
    WHERE p.user_id IS NOT NULL AND p.order_date IS NOT NULL
    UNION ALL
    SELECT user_id, CAST(redeemed_at AS DATE), 0, COALESCE(points, 0), 0
    FROM (SELECT DISTINCT redemption_id, user_id, redeemed_at, points FROM redemptions)
    WHERE user_id IS NOT NULL
), months AS (
    SELECT user_id, CAST(DATE_TRUNC('month', day) AS DATE) AS month,
           SUM(spend) AS spend, SUM(earned) AS earned, SUM(redeemed) AS redeemed
    FROM entries GROUP BY ALL
)
SELECT a.user_id, a.month, CAST(a.spend AS BIGINT) AS spend,
       CAST(CAST(a.earned AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS earned_points,
       CAST(a.redeemed AS BIGINT) AS redeemed_points,
       CAST(CAST(SUM(b.earned - b.redeemed * 10000) AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS balance
FROM months a JOIN months b ON b.user_id = a.user_id AND b.month <= a.month
GROUP BY a.user_id, a.month, a.spend, a.earned, a.redeemed
