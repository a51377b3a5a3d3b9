-- Spend per customer over purchases plus the accepted raw purchase lines.
WITH lines AS (
    SELECT DISTINCT * FROM purchase_inserts
), t AS (
    SELECT *, regexp_replace(order_date, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS d
    FROM lines
), accepted AS (
    SELECT user_id, product_id FROM t
    WHERE order_date IS NULL
       OR (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)
), everything AS (
    SELECT user_id, product_id FROM purchases
    UNION ALL
    SELECT user_id, product_id FROM accepted
)
SELECT e.user_id, CAST(SUM(m.price) AS BIGINT) AS total_amount
FROM everything e
JOIN menu_products m ON e.product_id = m.product_id
GROUP BY e.user_id
