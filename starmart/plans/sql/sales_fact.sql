-- The sales fact of a first load.
SELECT order_id, line_number, coalesce(customer_sk, -1) AS customer_sk,
       coalesce(product_sk, -1) AS product_sk, coalesce(category_sk, -1) AS category_sk,
       coalesce(strftime(order_date, '%Y%m%d')::INT, -1) AS date_sk, quantity, unit_price,
       line_total::DECIMAL(18, 2) AS line_total, year(order_date)::INT AS year
FROM sales
