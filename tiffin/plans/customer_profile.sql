-- One summary row per registered customer.
WITH users AS (
    SELECT user_id, MIN(signup_date) AS signup_date FROM app_users GROUP BY user_id
), named AS (
    SELECT DISTINCT user_id FROM gold_members
), joins AS (
    SELECT user_id, MIN(member_since) AS member_since FROM gold_members GROUP BY user_id
), act AS (
    SELECT user_id, COUNT(*) AS purchase_rows, COUNT(DISTINCT order_date) AS visit_days,
           MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
    FROM purchases
    GROUP BY user_id
), joined AS (
    SELECT p.user_id, m.price,
           CAST(m.price AS HUGEINT) * 100000000 AS num,
           CAST(r.spend_per_point * 10000 AS HUGEINT) AS den
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    LEFT JOIN point_rules r ON r.product_id = p.product_id
), money AS (
    SELECT user_id, SUM(price) AS total_amount,
           SUM(CASE WHEN num IS NULL OR den IS NULL OR den = 0 THEN NULL
                    ELSE sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) END) AS units
    FROM joined
    GROUP BY user_id
)
SELECT u.user_id, u.signup_date,
       n.user_id IS NOT NULL AS is_member,
       j.member_since,
       CAST(COALESCE(a.purchase_rows, 0) AS BIGINT) AS purchase_rows,
       CAST(COALESCE(a.visit_days, 0) AS BIGINT) AS visit_days,
       a.first_order_date, a.last_order_date,
       CAST(mo.total_amount AS BIGINT) AS total_amount,
       CAST(mo.units AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS total_points
FROM users u
LEFT JOIN named n ON n.user_id = u.user_id
LEFT JOIN joins j ON j.user_id = u.user_id
LEFT JOIN act a ON a.user_id = u.user_id
LEFT JOIN money mo ON mo.user_id = u.user_id
