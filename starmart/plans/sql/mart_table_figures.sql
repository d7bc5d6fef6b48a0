-- Rows, rows with an unknown key and the total of each table of a first load.
SELECT 'fact_sales' AS table_name, count(*) AS row_count,
       count(*) FILTER (customer_sk IS NULL OR category_sk IS NULL) AS unknown_rows,
       coalesce(sum(line_total), 0) AS total
FROM sales
UNION ALL SELECT 'fact_payments', count(*), count(*) - count(customer_sk), coalesce(sum(amount), 0)
FROM payments LEFT JOIN customers USING (customer_id)
UNION ALL SELECT 'dim_customer', count(*) + 1, 1, NULL FROM customers
UNION ALL SELECT 'dim_product', count(*) + 1, 1, NULL FROM products
UNION ALL SELECT 'dim_category', count(*) + 1, 1, NULL FROM categories
UNION ALL SELECT 'dim_time', count(*) + 1, 1, NULL FROM active_dates
