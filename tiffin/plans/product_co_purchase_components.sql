-- Connected components of the co-purchase graph (pairs in >= 5 baskets), labelled by smallest dish.
WITH RECURSIVE b AS (
    SELECT DISTINCT user_id, order_date, product_id FROM purchases
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT x.product_id AS a, y.product_id AS c
    FROM b x
    JOIN b y ON x.user_id = y.user_id AND x.order_date = y.order_date AND x.product_id < y.product_id
    GROUP BY 1, 2
    HAVING COUNT(*) >= 5
), edges AS (
    SELECT a AS src, c AS dst FROM pairs UNION SELECT c, a FROM pairs
), reach(v, label) AS (
    SELECT src, src FROM edges
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.v
)
SELECT v AS product_id, MIN(label) AS component_id
FROM reach
GROUP BY v
