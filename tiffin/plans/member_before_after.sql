-- Each member's purchase count and spend before and after the (earliest) join date.
WITH j AS (
    SELECT user_id, MIN(member_since) AS member_since FROM gold_members
    WHERE member_since IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
), p AS (
    SELECT p.user_id, p.order_date,
           (SELECT SUM(m.price) FROM menu_products m WHERE m.product_id = p.product_id) AS listed
    FROM purchases p WHERE p.user_id IS NOT NULL AND p.order_date IS NOT NULL
), s AS (
    SELECT j.user_id,
           COUNT(*) FILTER (WHERE p.order_date < j.member_since) AS ob,
           COUNT(*) FILTER (WHERE p.order_date >= j.member_since) AS oa,
           SUM(p.listed) FILTER (WHERE p.order_date < j.member_since) AS sb,
           SUM(p.listed) FILTER (WHERE p.order_date >= j.member_since) AS sa
    FROM j JOIN p ON p.user_id = j.user_id
    GROUP BY j.user_id
)
SELECT j.user_id, j.member_since,
       CAST(COALESCE(s.ob, 0) AS BIGINT) AS orders_before,
       CAST(COALESCE(s.oa, 0) AS BIGINT) AS orders_after,
       CAST(COALESCE(s.sb, 0) AS BIGINT) AS spend_before,
       CAST(COALESCE(s.sa, 0) AS BIGINT) AS spend_after
FROM j LEFT JOIN s ON s.user_id = j.user_id
