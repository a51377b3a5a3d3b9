-- Visit days in the 28 days before and after redemptions, by their size.
WITH spent AS (
    SELECT DISTINCT redemption_id, user_id, points, CAST(redeemed_at AS DATE) AS day FROM redemptions WHERE user_id IS NOT NULL
), visits AS (
    SELECT DISTINCT user_id, order_date FROM purchases
), counted AS (
    SELECT s.redemption_id, s.points,
           COUNT(*) FILTER (v.order_date < s.day) AS earlier, COUNT(*) FILTER (v.order_date > s.day) AS later
    FROM spent s LEFT JOIN visits v ON v.user_id = s.user_id AND v.order_date BETWEEN s.day - 28 AND s.day + 28
    WHERE s.day - 28 >= (SELECT MIN(order_date) FROM purchases) AND s.day + 28 <= (SELECT MAX(order_date) FROM purchases)
    GROUP BY s.redemption_id, s.points
)
SELECT points, COUNT(*) AS redemptions,
       CAST(SUM(earlier) AS BIGINT) AS visit_days_before, CAST(SUM(later) AS BIGINT) AS visit_days_after
FROM counted GROUP BY points
