-- Products without a sale in the second half of 2025.
SELECT product_id, max(order_date) AS last_sold, (DATE '2025-12-31' - last_sold)::INT AS idle_days,
       coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM products
LEFT JOIN (SELECT * FROM sales WHERE order_date <= DATE '2025-12-31') USING (product_id)
GROUP BY product_id
HAVING last_sold IS NULL OR last_sold < DATE '2025-07-01'
