-- The branch's distinct sales under the keys of a first load.
SELECT order_id, line_number, -1::BIGINT AS customer_sk, coalesce(product_sk, -1) AS product_sk,
       coalesce(category_sk, -1) AS category_sk,
       coalesce(strftime(order_date, '%Y%m%d')::INT, -1) AS date_sk, quantity, unit_price,
       line_total::DECIMAL(18, 2) AS line_total, year(order_date)::INT AS year
FROM (SELECT DISTINCT * EXCLUDE (row_id, bad_values), quantity * unit_price::DECIMAL(38, 2) AS line_total
      FROM typed_branch_lines)
LEFT JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND line_total < 10000000000000000
