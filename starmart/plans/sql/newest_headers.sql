-- Each order's newest header and the number of its other rows.
SELECT order_id, customer_id, order_date, src_seq, dropped_rows
FROM headers
JOIN (SELECT order_id, count(*) - 1 AS dropped_rows FROM order_header GROUP BY order_id) USING (order_id)
