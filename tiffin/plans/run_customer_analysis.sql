-- Rows each of the fourteen customer analyses returns, with default parameters.
SELECT 'customer_spend' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Total list-price spend per customer over purchases of listed dishes.
SELECT p.user_id, CAST(SUM(m.price) AS BIGINT) AS total_amount
FROM purchases p
JOIN menu_products m ON p.product_id = m.product_id
GROUP BY p.user_id
) AS customer_spend_rows
UNION ALL
SELECT 'visit_days' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Distinct purchase days per customer.
SELECT user_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS visit_days
FROM purchases
GROUP BY user_id
) AS visit_days_rows
UNION ALL
SELECT 'first_purchase' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Listed dishes bought on each customer's earliest purchase day (undated rows earliest).
WITH joined AS (
    SELECT p.user_id, p.order_date, p.product_id
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
), ranked AS (
    SELECT user_id, product_id,
           DENSE_RANK() OVER (PARTITION BY user_id ORDER BY order_date ASC NULLS FIRST) AS rnk
    FROM joined
)
SELECT user_id, product_id, CAST(rnk AS BIGINT) AS rnk
FROM ranked
WHERE rnk = 1
) AS first_purchase_rows
UNION ALL
SELECT 'top_products' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- The most purchased listed dish, ties to the smaller id.
SELECT p.product_id, CAST(COUNT(*) AS BIGINT) AS purchase_count
FROM purchases p
JOIN menu_products m ON p.product_id = m.product_id
GROUP BY p.product_id
ORDER BY purchase_count DESC, p.product_id ASC
LIMIT 1
) AS top_products_rows
UNION ALL
SELECT 'product_buyers' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Purchases of dish 210000000 per customer, most frequent first.
SELECT user_id, CAST(COUNT(user_id) AS BIGINT) AS order_count
FROM purchases
WHERE product_id = 210000000
GROUP BY user_id
ORDER BY order_count DESC, user_id ASC
) AS product_buyers_rows
UNION ALL
SELECT 'favorite_products' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Each customer's most bought dish or dishes (NULL dish counts 0).
WITH counts AS (
    SELECT user_id, product_id, COUNT(product_id) AS cnt
    FROM purchases
    GROUP BY user_id, product_id
), ranked AS (
    SELECT user_id, product_id,
           DENSE_RANK() OVER (PARTITION BY user_id ORDER BY cnt DESC) AS rnk
    FROM counts
)
SELECT user_id, product_id
FROM ranked
WHERE rnk = 1
) AS favorite_products_rows
UNION ALL
SELECT 'first_member_purchase' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Purchases on each member's first purchase day on or after joining.
WITH matched AS (
    SELECT p.user_id, p.order_date, p.product_id, g.member_since
    FROM purchases p
    JOIN gold_members g ON p.user_id = g.user_id AND p.order_date >= g.member_since
), ranked AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY user_id ORDER BY order_date ASC) AS rnk
    FROM matched
)
SELECT user_id, order_date, product_id, member_since, CAST(rnk AS BIGINT) AS rnk
FROM ranked
WHERE rnk = 1
) AS first_member_purchase_rows
UNION ALL
SELECT 'last_pre_member_purchase' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Purchases on each member's last purchase day on or before joining.
WITH matched AS (
    SELECT p.user_id, p.order_date, p.product_id, g.member_since
    FROM purchases p
    JOIN gold_members g ON p.user_id = g.user_id AND p.order_date <= g.member_since
), ranked AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY user_id ORDER BY order_date DESC) AS rnk
    FROM matched
)
SELECT user_id, order_date, product_id, member_since, CAST(rnk AS BIGINT) AS rnk
FROM ranked
WHERE rnk = 1
) AS last_pre_member_purchase_rows
UNION ALL
SELECT 'pre_member_spend' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Listed purchases and spend of each member up to and including the join day.
SELECT p.user_id,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(m.price) AS BIGINT) AS total_amount
FROM purchases p
JOIN gold_members g ON p.user_id = g.user_id AND p.order_date <= g.member_since
JOIN menu_products m ON m.product_id = p.product_id
GROUP BY p.user_id
) AS pre_member_spend_rows
UNION ALL
SELECT 'customer_points' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Points (price / spend_per_point, half up to 4 places) and cashback (points / 2.5) per customer.
-- Points are carried as integers of 1/10000 point so every step is exact.
WITH joined AS (
    SELECT p.user_id,
           CAST(m.price AS HUGEINT) * 100000000 AS num,
           CAST(r.spend_per_point * 10000 AS HUGEINT) AS den
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    LEFT JOIN point_rules r ON r.product_id = p.product_id
), earned AS (
    SELECT user_id,
           CASE WHEN num IS NULL OR den IS NULL OR den = 0 THEN NULL
                ELSE sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den)))
           END AS units
    FROM joined
), totals AS (
    SELECT user_id, SUM(units) AS units FROM earned GROUP BY user_id
)
SELECT user_id,
       CAST(units AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS total_points,
       CAST(sign(units) * ((2 * abs(units * 10) + 25) // 50) AS DECIMAL(38,0))
           * CAST(0.0001 AS DECIMAL(5,4)) AS total_cashback
FROM totals
ORDER BY units DESC NULLS LAST, user_id ASC
) AS customer_points_rows
UNION ALL
SELECT 'top_points_products' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- The dish that earned the most points, ties to the smaller id.
WITH joined AS (
    SELECT p.product_id,
           CAST(m.price AS HUGEINT) * 100000000 AS num,
           CAST(r.spend_per_point * 10000 AS HUGEINT) AS den
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    LEFT JOIN point_rules r ON r.product_id = p.product_id
), earned AS (
    SELECT product_id,
           CASE WHEN num IS NULL OR den IS NULL OR den = 0 THEN NULL
                ELSE sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den)))
           END AS units
    FROM joined
), totals AS (
    SELECT product_id, SUM(units) AS units FROM earned GROUP BY product_id
)
SELECT product_id, CAST(units AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS total_points
FROM totals
WHERE units IS NOT NULL
ORDER BY units DESC, product_id ASC
LIMIT 1
) AS top_points_products_rows
UNION ALL
SELECT 'first_year_points' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Every purchase in a member's first year (join day to first anniversary), at 0.5 points per rupee.
SELECT p.user_id, p.order_date, p.product_id, m.price, g.member_since,
       CAST(m.price AS DECIMAL(20,0)) * CAST(0.5 AS DECIMAL(1,1)) AS points
FROM purchases p
JOIN gold_members g
  ON p.user_id = g.user_id
 AND p.order_date >= g.member_since
 AND p.order_date <= CAST(g.member_since + INTERVAL 12 MONTH AS DATE)
JOIN menu_products m ON m.product_id = p.product_id
) AS first_year_points_rows
UNION ALL
SELECT 'purchase_ranks' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Every purchase ranked newest first within its customer, gaps after ties.
SELECT user_id, order_date, product_id,
       CAST(RANK() OVER (PARTITION BY user_id ORDER BY order_date DESC NULLS LAST) AS BIGINT) AS rnk
FROM purchases
) AS purchase_ranks_rows
UNION ALL
SELECT 'member_purchase_ranks' AS analysis, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
-- Every purchase ranked newest first; purchases not made as a member are labelled 'na'.
WITH attached AS (
    SELECT p.user_id, p.product_id, p.order_date, g.member_since
    FROM purchases p
    LEFT JOIN gold_members g ON p.user_id = g.user_id AND p.order_date >= g.member_since
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY order_date DESC NULLS LAST) AS rnk
    FROM attached
)
SELECT user_id, product_id, order_date, member_since,
       CASE WHEN member_since IS NULL THEN 'na' ELSE CAST(rnk AS VARCHAR) END AS ranking
FROM ranked
) AS member_purchase_ranks_rows
