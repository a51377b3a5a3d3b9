-- Points and cashback (points / 2.5) each customer earned per calendar month.
WITH joined AS (
    SELECT p.user_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
           CAST(m.price AS HUGEINT) * 100000000 AS num,
           CAST(r.spend_per_point * 10000 AS HUGEINT) AS den
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    LEFT JOIN point_rules r ON r.product_id = p.product_id
    WHERE p.user_id IS NOT NULL AND p.order_date IS NOT NULL
), earned AS (
    SELECT user_id, month,
           CASE WHEN num IS NULL OR den IS NULL OR den = 0 THEN NULL
                ELSE sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) END AS units
    FROM joined
), t AS (
    SELECT user_id, month, COALESCE(SUM(units), 0) AS units FROM earned GROUP BY 1, 2
)
SELECT user_id, month,
       CAST(units AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS points,
       CAST(sign(units) * ((2 * abs(units * 10) + 25) // 50) AS DECIMAL(38,0))
           * CAST(0.0001 AS DECIMAL(5,4)) AS cashback
FROM t
