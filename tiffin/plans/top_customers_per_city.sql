-- The 3 highest-spending customers of each normalised home city, ties kept.
WITH cities AS (
    SELECT user_id,
           MIN(NULLIF(lower(regexp_replace(city, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')), '')) AS city
    FROM app_users
    GROUP BY user_id
), spend AS (
    SELECT p.user_id, SUM(m.price) AS total_amount
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
    WHERE p.user_id IS NOT NULL
    GROUP BY p.user_id
), r AS (
    SELECT c.city, s.user_id, s.total_amount,
           RANK() OVER (PARTITION BY c.city ORDER BY s.total_amount DESC NULLS LAST) AS rnk
    FROM spend s
    LEFT JOIN cities c ON c.user_id = s.user_id
)
SELECT city, user_id, CAST(total_amount AS BIGINT) AS total_amount, CAST(rnk AS BIGINT) AS rnk
FROM r
WHERE rnk <= 3
