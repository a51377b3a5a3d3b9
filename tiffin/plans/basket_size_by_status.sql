-- Visits, items and distinct dishes per visit by order month, for members and non-members.
WITH v AS (
    SELECT user_id, order_date, COUNT(*) AS items, COUNT(DISTINCT product_id) AS dishes
    FROM purchases
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id, order_date
), s AS (
    SELECT v.*,
           CASE WHEN EXISTS (SELECT 1 FROM gold_members g
                             WHERE g.user_id = v.user_id AND g.member_since <= v.order_date)
                THEN 'member' ELSE 'non_member' END AS status
    FROM v
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       status,
       CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(SUM(items) AS BIGINT) AS purchase_rows,
       AVG(items)::DOUBLE AS avg_items_per_visit,
       AVG(dishes)::DOUBLE AS avg_dishes_per_visit
FROM s
GROUP BY 1, 2
