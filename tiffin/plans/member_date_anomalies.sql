-- Membership rows with no user, no date, a join before signup, or a repeated user.
WITH users AS (
    SELECT user_id, MIN(signup_date) AS first_signup FROM app_users GROUP BY user_id
), rows_per_user AS (
    SELECT user_id, COUNT(*) AS n FROM gold_members GROUP BY user_id
), g AS (
    SELECT gm.user_id, gm.member_since, u.user_id AS known_user, u.first_signup, r.n
    FROM gold_members gm
    LEFT JOIN users u ON u.user_id = gm.user_id
    LEFT JOIN rows_per_user r ON r.user_id IS NOT DISTINCT FROM gm.user_id
)
SELECT user_id, member_since, 'no_user' AS issue FROM g WHERE known_user IS NULL
UNION ALL
SELECT user_id, member_since, 'null_date' FROM g WHERE member_since IS NULL
UNION ALL
SELECT user_id, member_since, 'before_signup' FROM g WHERE member_since < first_signup
UNION ALL
SELECT user_id, member_since, 'repeated' FROM g WHERE n >= 2
