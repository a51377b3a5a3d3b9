-- Buyers and list-price spend per normalised home city (trimmed, lower-cased).
WITH cities AS (
    SELECT user_id,
           MIN(NULLIF(lower(regexp_replace(city, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')), '')) AS city
    FROM app_users
    GROUP BY user_id
), j AS (
    SELECT p.user_id, m.price
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
)
SELECT c.city,
       CAST(COUNT(DISTINCT j.user_id) AS BIGINT) AS buyers,
       CAST(SUM(j.price) AS BIGINT) AS total_amount
FROM j
LEFT JOIN cities c ON c.user_id = j.user_id
GROUP BY c.city
