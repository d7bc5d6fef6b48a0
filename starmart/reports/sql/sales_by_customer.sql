-- Sales per known customer, and of all others together.
SELECT c.customer_id, coalesce(c.name, 'UNKNOWN') AS name, count(DISTINCT order_id) AS order_count,
       count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(line_total) AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM sales LEFT JOIN customers c USING (customer_sk)
GROUP BY ALL
