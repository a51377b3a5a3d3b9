-- Daily purchases and revenue counting only rows loaded before midnight UTC 3 days after the order day.
WITH p AS (
    SELECT p.*, (SELECT SUM(m.price) FROM menu_products m WHERE m.product_id = p.product_id) AS listed
    FROM purchases p
    WHERE p.order_date IS NOT NULL
      AND epoch(p.loaded_at) < (CAST(p.order_date AS DATE) - DATE '1970-01-01' + 3) * 86400
)
SELECT order_date, CAST(COUNT(*) AS BIGINT) AS purchase_rows, CAST(COALESCE(SUM(listed), 0) AS BIGINT) AS revenue
FROM p
GROUP BY order_date
