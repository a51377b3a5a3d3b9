-- Longest run of consecutive visit days, its first day, and the number of runs.
WITH d AS (
    SELECT DISTINCT user_id, order_date FROM purchases
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), i AS (
    SELECT user_id, order_date,
           order_date - CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date) AS INTEGER) AS island
    FROM d
), r AS (
    SELECT user_id, island, COUNT(*) AS len, MIN(order_date) AS start FROM i GROUP BY 1, 2
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY len DESC, start ASC) AS rn,
           COUNT(*) OVER (PARTITION BY user_id) AS streaks
    FROM r
)
SELECT user_id, CAST(len AS INTEGER) AS longest_streak, start AS streak_start,
       CAST(streaks AS BIGINT) AS streaks
FROM ranked
WHERE rn = 1
