-- Listed dishes bought on customers' first purchase day, by number of such customers.
WITH joined AS (
    SELECT p.user_id, p.order_date, p.product_id
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
), r AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY user_id ORDER BY order_date ASC NULLS FIRST) AS rnk
    FROM joined
)
SELECT product_id,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS first_buyers,
       CAST(COUNT(*) AS BIGINT) AS first_rows
FROM r
WHERE rnk = 1
GROUP BY product_id
ORDER BY first_buyers DESC, product_id ASC
