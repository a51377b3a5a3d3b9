-- Change of yearly spend around each join month, for those who joined and those who had not a year later.
WITH spend AS (
    SELECT p.user_id, DATE_TRUNC('month', p.order_date) AS bought, COALESCE(SUM(m.price), 0) AS spend
    FROM purchases p LEFT JOIN menu_products m USING (product_id)
    WHERE p.user_id IS NOT NULL AND p.order_date IS NOT NULL
    GROUP BY ALL
), joined AS (
    SELECT user_id, DATE_TRUNC('month', MIN(member_since)) AS joined FROM gold_members GROUP BY user_id
), months AS (
    SELECT UNNEST(GENERATE_SERIES(CAST(MIN(bought) + INTERVAL 12 MONTH AS TIMESTAMP),
                                  CAST(MAX(bought) - INTERVAL 12 MONTH AS TIMESTAMP), INTERVAL 1 MONTH)) AS month
    FROM spend
), changes AS (
    SELECT month, user_id, SUM(CASE WHEN bought > month THEN spend ELSE -spend END) AS change
    FROM months JOIN spend ON bought <> month AND bought BETWEEN month - INTERVAL 12 MONTH AND month + INTERVAL 12 MONTH
    GROUP BY ALL HAVING MIN(bought) < month
), sides AS (
    SELECT c.month, c.change, COALESCE(j.joined = c.month, FALSE) AS member
    FROM changes c LEFT JOIN joined j USING (user_id)
    WHERE j.joined = c.month OR j.joined > c.month + INTERVAL 12 MONTH
       OR c.user_id NOT IN (SELECT user_id FROM gold_members WHERE user_id IS NOT NULL)
)
SELECT CAST(month AS DATE) AS join_month, COUNT(*) FILTER (member) AS members, COUNT(*) FILTER (NOT member) AS others,
       AVG(change) FILTER (member) AS member_change, AVG(change) FILTER (NOT member) AS other_change,
       AVG(change) FILTER (member) - AVG(change) FILTER (NOT member) AS effect
FROM sides GROUP BY month HAVING BOOL_OR(member) AND NOT BOOL_AND(member)
