-- Monthly activity and spend of members by join month, 12 months either side of joining.
WITH j AS (
    SELECT user_id, CAST(date_trunc('month', MIN(member_since)) AS DATE) AS cohort_month
    FROM gold_members WHERE member_since IS NOT NULL GROUP BY user_id
), sizes AS (
    SELECT cohort_month, COUNT(*) AS members FROM j GROUP BY 1
), p AS (
    SELECT p.user_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
           (SELECT SUM(m.price) FROM menu_products m WHERE m.product_id = p.product_id) AS listed
    FROM purchases p WHERE p.user_id IS NOT NULL AND p.order_date IS NOT NULL
), x AS (
    SELECT j.cohort_month, CAST(date_diff('month', j.cohort_month, p.month) AS INTEGER) AS month_offset,
           p.user_id, p.listed
    FROM p JOIN j ON j.user_id = p.user_id
)
SELECT x.cohort_month, x.month_offset, CAST(s.members AS BIGINT) AS members,
       CAST(COUNT(DISTINCT x.user_id) AS BIGINT) AS active_members,
       CAST(COALESCE(SUM(x.listed), 0) AS BIGINT) AS spend
FROM x JOIN sizes s ON s.cohort_month = x.cohort_month
WHERE x.month_offset BETWEEN -12 AND 12
GROUP BY x.cohort_month, x.month_offset, s.members
