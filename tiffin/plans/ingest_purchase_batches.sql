-- Raw purchase lines (each line once) accepted by ingestion, order dates as DATE.
WITH lines AS (
    SELECT DISTINCT * FROM purchase_inserts
), t AS (
    SELECT *, regexp_replace(order_date, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS d
    FROM lines
)
SELECT batch_id, row_no, user_id, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS order_date, product_id
FROM t
WHERE order_date IS NULL
   OR (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)
