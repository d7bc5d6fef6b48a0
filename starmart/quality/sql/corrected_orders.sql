-- Orders whose newest header differs from their first, with the sales that moved.
WITH firsts AS (
    SELECT order_id, customer_id AS first_customer_id, order_date AS first_order_date FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_seq) = 1
)
SELECT order_id, customer_id, order_date, first_customer_id, first_order_date,
       count(line_total) AS line_count, coalesce(sum(line_total), 0) AS revenue
FROM headers JOIN firsts USING (order_id) LEFT JOIN lines USING (order_id)
WHERE customer_id IS DISTINCT FROM first_customer_id OR order_date IS DISTINCT FROM first_order_date
GROUP BY ALL
