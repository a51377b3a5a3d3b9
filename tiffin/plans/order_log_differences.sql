-- Customer, day and dish whose units differ between the purchase log and the order system.
WITH logged AS (
    SELECT user_id, order_date, product_id, COUNT(*) AS units
    FROM purchases WHERE order_date >= DATE '2021-01-01' GROUP BY ALL
), ordered AS (
    SELECT o.user_id, o.order_date, l.product_id, SUM(COALESCE(l.quantity, 0)) AS units
    FROM app_orders o JOIN order_lines l USING (order_id)
    WHERE o.order_date >= DATE '2021-01-01' GROUP BY ALL
)
SELECT COALESCE(a.user_id, b.user_id) AS user_id, COALESCE(a.order_date, b.order_date) AS order_date,
       COALESCE(a.product_id, b.product_id) AS product_id,
       CAST(COALESCE(a.units, 0) AS BIGINT) AS logged_units, CAST(COALESCE(b.units, 0) AS BIGINT) AS ordered_units
FROM logged a
FULL JOIN ordered b
  ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.order_date = b.order_date
 AND a.product_id IS NOT DISTINCT FROM b.product_id
WHERE COALESCE(a.units, 0) <> COALESCE(b.units, 0)
