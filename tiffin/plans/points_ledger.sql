-- Daily points and running point balance of each customer.
WITH joined AS (
    SELECT p.user_id, p.order_date,
           CAST(m.price AS HUGEINT) * 100000000 AS num,
           CAST(r.spend_per_point * 10000 AS HUGEINT) AS den
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    LEFT JOIN point_rules r ON r.product_id = p.product_id
    WHERE p.user_id IS NOT NULL AND p.order_date IS NOT NULL
), earned AS (
    SELECT user_id, order_date,
           CASE WHEN num IS NULL OR den IS NULL OR den = 0 THEN NULL
                ELSE sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) END AS units
    FROM joined
), d AS (
    SELECT user_id, order_date, COALESCE(SUM(units), 0) AS units FROM earned GROUP BY 1, 2
)
SELECT user_id, order_date,
       CAST(units AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS day_points,
       CAST(SUM(units) OVER (PARTITION BY user_id ORDER BY order_date) AS DECIMAL(38,0))
           * CAST(0.0001 AS DECIMAL(5,4)) AS balance
FROM d
