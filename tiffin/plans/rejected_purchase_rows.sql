-- Raw purchase lines (each line once) whose order date is not a strict ISO calendar date.
WITH lines AS (
    SELECT DISTINCT * FROM purchase_inserts
), t AS (
    SELECT *, regexp_replace(order_date, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS d
    FROM lines
)
SELECT batch_id, row_no, user_id, order_date, product_id, 'bad_order_date' AS reason
FROM t
WHERE order_date IS NOT NULL
  AND NOT (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)
