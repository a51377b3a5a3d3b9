-- Groups of identical purchase rows (NULL equal to NULL) with their number of copies.
SELECT user_id, order_date, product_id, loaded_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM purchases
GROUP BY user_id, order_date, product_id, loaded_at
HAVING COUNT(*) >= 2
