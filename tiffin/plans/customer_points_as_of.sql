-- Points and cashback each customer had earned by 2020-12-31.
WITH joined AS (
    SELECT p.user_id,
           CAST(m.price AS HUGEINT) * 100000000 AS num,
           CAST(r.spend_per_point * 10000 AS HUGEINT) AS den
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    LEFT JOIN point_rules r ON r.product_id = p.product_id
    WHERE p.user_id IS NOT NULL AND p.order_date IS NOT NULL AND p.order_date <= DATE '2020-12-31'
), earned AS (
    SELECT user_id,
           CASE WHEN num IS NULL OR den IS NULL OR den = 0 THEN NULL
                ELSE sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) END AS units
    FROM joined
), totals AS (
    SELECT user_id, COALESCE(SUM(units), 0) AS units FROM earned GROUP BY user_id
)
SELECT user_id,
       CAST(units AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS total_points,
       CAST(sign(units) * ((2 * abs(units * 10) + 25) // 50) AS DECIMAL(38,0))
           * CAST(0.0001 AS DECIMAL(5,4)) AS total_cashback
FROM totals
