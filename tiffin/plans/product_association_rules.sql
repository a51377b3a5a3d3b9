-- Rules X -> Y over customer-day baskets with support >= 5 baskets and confidence >= 0.1.
WITH b AS (
    SELECT DISTINCT user_id, order_date, product_id FROM purchases
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
), n AS (
    SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id
), total AS (
    SELECT COUNT(*) AS baskets FROM (SELECT DISTINCT user_id, order_date FROM b)
), pairs AS (
    SELECT x.product_id AS antecedent, y.product_id AS consequent, COUNT(*) AS user_days
    FROM b x
    JOIN b y ON x.user_id = y.user_id AND x.order_date = y.order_date AND x.product_id <> y.product_id
    GROUP BY 1, 2
    HAVING COUNT(*) >= 5
)
SELECT p.antecedent, p.consequent, CAST(p.user_days AS BIGINT) AS user_days,
       CAST(p.user_days AS DOUBLE) / (SELECT baskets FROM total) AS support,
       CAST(p.user_days AS DOUBLE) / nx.n AS confidence,
       (CAST(p.user_days AS DOUBLE) / nx.n) / (CAST(ny.n AS DOUBLE) / (SELECT baskets FROM total)) AS lift
FROM pairs p
JOIN n nx ON nx.product_id = p.antecedent
JOIN n ny ON ny.product_id = p.consequent
WHERE CAST(p.user_days AS DOUBLE) / nx.n >= 0.1
