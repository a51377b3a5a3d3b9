-- Recency, frequency and monetary value as of 2021-12-31 with 1-to-5 scores.
WITH p AS (
    SELECT p.user_id, p.order_date,
           (SELECT SUM(m.price) FROM menu_products m WHERE m.product_id = p.product_id) AS listed
    FROM purchases p
    WHERE p.user_id IS NOT NULL AND p.order_date IS NOT NULL AND p.order_date <= DATE '2021-12-31'
), m AS (
    SELECT user_id,
           CAST(DATE '2021-12-31' - MAX(order_date) AS INTEGER) AS recency_days,
           COUNT(DISTINCT order_date) AS frequency,
           COALESCE(SUM(listed), 0) AS monetary
    FROM p
    GROUP BY user_id
), w AS (
    SELECT *,
           RANK() OVER (ORDER BY recency_days DESC) - 1 AS r_worse,
           RANK() OVER (ORDER BY frequency ASC) - 1 AS f_worse,
           RANK() OVER (ORDER BY monetary ASC) - 1 AS m_worse,
           COUNT(*) OVER () AS n
    FROM m
)
SELECT user_id, recency_days, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS BIGINT) AS monetary,
       CAST(1 + (5 * r_worse) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * f_worse) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * m_worse) // n AS INTEGER) AS m_score
FROM w
