-- Members and new members at each month end from 2014-01-31 to 2021-12-31.
WITH j AS (
    SELECT user_id, MIN(member_since) AS d FROM gold_members
    WHERE member_since IS NOT NULL GROUP BY user_id
), cal AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM range(TIMESTAMP '2014-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH) t(m)
)
SELECT month_end,
       CAST((SELECT COUNT(*) FROM j WHERE j.d <= cal.month_end) AS BIGINT) AS members,
       CAST((SELECT COUNT(*) FROM j WHERE date_trunc('month', j.d) = date_trunc('month', cal.month_end)) AS BIGINT) AS new_members
FROM cal
