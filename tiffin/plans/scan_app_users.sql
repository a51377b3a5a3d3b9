-- Every registered-customer row as stored, repeats included.
SELECT * FROM app_users
