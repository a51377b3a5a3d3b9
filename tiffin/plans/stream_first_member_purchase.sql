-- First purchase day on or after joining per member, as maintained from the purchase stream.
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
