-- Purchases and revenue by list-price band, with each band's share of revenue.
WITH b AS (
    SELECT CASE WHEN m.price IS NULL THEN 'unknown'
                WHEN m.price >= 1000 THEN '1000+'
                WHEN m.price >= 500 THEN '500-999'
                WHEN m.price >= 250 THEN '250-499'
                WHEN m.price >= 100 THEN '100-249'
                ELSE '0-99' END AS price_band,
           m.price
    FROM purchases p
    JOIN menu_products m ON p.product_id = m.product_id
), g AS (
    SELECT price_band, COUNT(*) AS purchase_rows, COALESCE(SUM(price), 0) AS revenue
    FROM b
    GROUP BY price_band
)
SELECT price_band,
       CAST(purchase_rows AS BIGINT) AS purchase_rows,
       CAST(revenue AS BIGINT) AS revenue,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS revenue_share
FROM g
