-- Days from each customer's signup to their first order.
WITH s AS (
    SELECT user_id, MIN(signup_date) AS signup_date FROM app_users
    WHERE signup_date IS NOT NULL GROUP BY user_id
), f AS (
    SELECT user_id, MIN(order_date) AS first_order_date FROM purchases
    WHERE order_date IS NOT NULL GROUP BY user_id
)
SELECT s.user_id, s.signup_date, f.first_order_date,
       CAST(f.first_order_date - s.signup_date AS INTEGER) AS days_to_first_order
FROM s JOIN f ON f.user_id = s.user_id
