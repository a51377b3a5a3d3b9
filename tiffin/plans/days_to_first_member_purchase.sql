-- Days from each member's join date to their first order as a member.
WITH j AS (
    SELECT user_id, MIN(member_since) AS member_since FROM gold_members
    WHERE member_since IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
), f AS (
    SELECT j.user_id, MIN(p.order_date) AS first_order_date
    FROM j JOIN purchases p ON p.user_id = j.user_id AND p.order_date >= j.member_since
    GROUP BY j.user_id
)
SELECT j.user_id, j.member_since, f.first_order_date,
       CAST(f.first_order_date - j.member_since AS INTEGER) AS days_to_first_order
FROM j LEFT JOIN f ON f.user_id = j.user_id
