-- The sales fact after three batches equals a full load, with the batch that last touched each row.
SELECT order_id, line_number, coalesce(customer_sk, -1) AS customer_sk,
       coalesce(product_sk, -1) AS product_sk, coalesce(category_sk, -1) AS category_sk,
       coalesce(strftime(s.order_date, '%Y%m%d')::INT, -1) AS date_sk, quantity, unit_price,
       line_total::DECIMAL(18, 2) AS line_total, year(s.order_date)::INT AS year,
       CASE WHEN greatest(s.received_at, h.received_at) < TIMESTAMP '2024-06-01' THEN 1
            WHEN greatest(s.received_at, h.received_at) < TIMESTAMP '2025-06-01' THEN 2
            ELSE 3 END AS last_batch
FROM sales s LEFT JOIN headers h USING (order_id)
