-- Every loyalty sign-up row as stored, repeats included.
SELECT * FROM gold_members
