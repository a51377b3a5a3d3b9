-- Every menu row as stored, repeats included.
SELECT * FROM menu_products
