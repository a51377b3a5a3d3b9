-- Points of non-members over the last year, at their own rates and at the first-year gold rate.
WITH lines AS (
    SELECT p.user_id, m.price * 5000 AS gold,
           CASE WHEN r.spend_per_point <> 0 THEN CAST(FLOOR(CAST(m.price AS HUGEINT) * 200000000
               / CAST(r.spend_per_point * 10000 AS BIGINT) / 2 + 0.5) AS HUGEINT) END AS regular
    FROM purchases p JOIN menu_products m USING (product_id) LEFT JOIN point_rules r USING (product_id)
    WHERE p.order_date > DATE '2020-12-31' AND p.order_date <= DATE '2021-12-31'
      AND p.user_id IS NOT NULL AND p.user_id NOT IN (SELECT user_id FROM gold_members WHERE user_id IS NOT NULL)
), sums AS (
    SELECT user_id, COALESCE(SUM(regular), 0) AS regular, COALESCE(SUM(gold), 0) AS gold FROM lines GROUP BY user_id
)
SELECT user_id, CAST(CAST(regular AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS regular_points,
       CAST(CAST(gold AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS gold_points,
       CAST(CAST(gold - regular AS DECIMAL(34, 0)) * 0.0001 AS DECIMAL(38, 4)) AS extra_points
FROM sums
