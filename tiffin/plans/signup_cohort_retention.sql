-- Monthly retention of customers grouped by signup month.
WITH s AS (
    SELECT user_id, CAST(date_trunc('month', MIN(signup_date)) AS DATE) AS cohort_month
    FROM app_users WHERE signup_date IS NOT NULL GROUP BY user_id
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM s GROUP BY 1
), am AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM purchases WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), a AS (
    SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, am.month) AS INTEGER) AS months_since,
           COUNT(*) AS active_users
    FROM am JOIN s ON s.user_id = am.user_id
    WHERE am.month >= s.cohort_month
    GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, CAST(z.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_users AS BIGINT) AS active_users,
       CAST(a.active_users AS DOUBLE) / z.cohort_size AS retention
FROM a JOIN sizes z ON z.cohort_month = a.cohort_month
