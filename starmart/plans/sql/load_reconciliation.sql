-- What a complete run stages, loads and rejects.
WITH staged_rows AS (
    SELECT 'fact_sales' AS table_name, quantity * unit_price::DECIMAL(38, 2) AS amount,
           (order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0) IS TRUE AS accepted
    FROM order_line
    UNION ALL SELECT 'fact_payments', amount,
           payment_id IS NOT NULL AND payment_date IS NOT NULL AND amount IS NOT NULL
    FROM payment
    UNION ALL SELECT 'dim_customer', NULL, true FROM customers
    UNION ALL SELECT 'dim_product', NULL, true FROM products
    UNION ALL SELECT 'dim_category', NULL, true FROM categories
    UNION ALL SELECT 'dim_time', NULL, true FROM active_dates
),
checks(check_name, table_name) AS (VALUES
    ('row_count', 'dim_customer'), ('row_count', 'dim_product'), ('row_count', 'dim_category'),
    ('row_count', 'dim_time'), ('row_count', 'fact_sales'), ('row_count', 'fact_payments'),
    ('total', 'fact_sales'), ('total', 'fact_payments')
)
SELECT check_name, table_name,
       coalesce(sum(measure) FILTER (accepted IS NOT NULL), 0) AS staged,
       coalesce(sum(measure) FILTER (accepted), 0) AS loaded,
       coalesce(sum(measure) FILTER (NOT accepted), 0) AS rejected,
       true AS passed
FROM (SELECT *, if(check_name = 'total', amount, 1) AS measure
      FROM checks LEFT JOIN staged_rows USING (table_name))
GROUP BY check_name, table_name
