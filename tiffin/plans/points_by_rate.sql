-- Purchases and exact points per earning rate, with each rate's share of all points.
WITH joined AS (
    SELECT r.spend_per_point,
           CAST(m.price AS HUGEINT) * 100000000 AS num,
           CAST(r.spend_per_point * 10000 AS HUGEINT) AS den
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    JOIN point_rules r ON r.product_id = p.product_id
    WHERE m.price IS NOT NULL AND r.spend_per_point <> 0
), earned AS (
    SELECT spend_per_point,
           sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS units
    FROM joined
), rates AS (
    SELECT spend_per_point, COUNT(*) AS purchase_rows, SUM(units) AS units
    FROM earned GROUP BY spend_per_point
)
SELECT spend_per_point,
       CAST(purchase_rows AS BIGINT) AS purchase_rows,
       CAST(units AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS total_points,
       CAST(units AS DOUBLE) / CAST(SUM(units) OVER () AS DOUBLE) AS points_share
FROM rates
