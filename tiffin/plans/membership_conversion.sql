-- Share of each signup month's customers who became members, and their mean days to join.
WITH s AS (
    SELECT user_id, MIN(signup_date) AS signup_date FROM app_users
    WHERE signup_date IS NOT NULL GROUP BY user_id
), j AS (
    SELECT user_id, MIN(member_since) AS member_since FROM gold_members
    WHERE member_since IS NOT NULL GROUP BY user_id
)
SELECT CAST(date_trunc('month', s.signup_date) AS DATE) AS signup_month,
       CAST(COUNT(*) AS BIGINT) AS users,
       CAST(COUNT(j.member_since) AS BIGINT) AS members,
       CAST(COUNT(j.member_since) AS DOUBLE) / COUNT(*) AS conversion_rate,
       AVG(j.member_since - s.signup_date) AS avg_days_to_join
FROM s LEFT JOIN j ON j.user_id = s.user_id
GROUP BY 1
