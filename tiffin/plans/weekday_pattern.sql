-- Share of purchases on each ISO weekday for members and non-members.
WITH p AS (
    SELECT CAST(isodow(p.order_date) AS INTEGER) AS weekday,
           CASE WHEN EXISTS (SELECT 1 FROM gold_members g
                             WHERE g.user_id = p.user_id AND g.member_since <= p.order_date)
                THEN 'member' ELSE 'non_member' END AS status
    FROM purchases p
    WHERE p.order_date IS NOT NULL
), c AS (
    SELECT weekday, status, COUNT(*) AS purchase_rows FROM p GROUP BY 1, 2
)
SELECT weekday, status, CAST(purchase_rows AS BIGINT) AS purchase_rows,
       CAST(purchase_rows AS DOUBLE) / CAST(SUM(purchase_rows) OVER (PARTITION BY status) AS DOUBLE) AS share
FROM c
