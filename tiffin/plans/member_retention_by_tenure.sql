-- Share of each join month's members with an order on or after 1, 3, 6 and 12 months in.
WITH members AS (
    SELECT user_id, MIN(member_since) AS member_since
    FROM gold_members WHERE member_since IS NOT NULL GROUP BY user_id
), last_order AS (
    SELECT user_id, MAX(order_date) AS last_day
    FROM purchases WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id
), m AS (
    SELECT members.member_since, last_order.last_day
    FROM members LEFT JOIN last_order ON members.user_id = last_order.user_id
)
SELECT CAST(date_trunc('month', member_since) AS DATE) AS join_month,
       CAST(COUNT(*) AS BIGINT) AS members,
       AVG(CASE WHEN last_day >= CAST(member_since + INTERVAL 1 MONTH AS DATE) THEN 1.0 ELSE 0.0 END)::DOUBLE AS retained_1m,
       AVG(CASE WHEN last_day >= CAST(member_since + INTERVAL 3 MONTH AS DATE) THEN 1.0 ELSE 0.0 END)::DOUBLE AS retained_3m,
       AVG(CASE WHEN last_day >= CAST(member_since + INTERVAL 6 MONTH AS DATE) THEN 1.0 ELSE 0.0 END)::DOUBLE AS retained_6m,
       AVG(CASE WHEN last_day >= CAST(member_since + INTERVAL 12 MONTH AS DATE) THEN 1.0 ELSE 0.0 END)::DOUBLE AS retained_12m
FROM m
GROUP BY 1
