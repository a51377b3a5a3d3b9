-- Every purchase row as stored, repeats included.
SELECT * FROM purchases
