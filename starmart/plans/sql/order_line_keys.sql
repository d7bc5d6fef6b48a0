-- Consecutive keys for the distinct pairs of order and line number.
SELECT row_number() OVER (ORDER BY order_id, line_number) AS line_sk, order_id, line_number
FROM order_line
WHERE order_id IS NOT NULL AND line_number IS NOT NULL
GROUP BY order_id, line_number
