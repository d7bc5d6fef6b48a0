-- The rows that a load would reject, per table and reason.
WITH checked(table_name, reject_reason, value) AS (
    SELECT 'order_line',
           CASE WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_unit_price' END,
           quantity * unit_price::DECIMAL(38, 2)
    FROM order_line
    UNION ALL SELECT 'payment',
           CASE WHEN payment_id IS NULL THEN 'missing_payment_id'
                WHEN payment_date IS NULL THEN 'missing_payment_date'
                WHEN amount IS NULL THEN 'missing_amount' END,
           amount
    FROM payment
    UNION ALL SELECT 'order_header', 'missing_order_id', NULL
    FROM order_header WHERE order_id IS NULL
    UNION ALL SELECT 'src_customer', 'missing_customer_id', NULL
    FROM src_customer WHERE customer_id IS NULL
    UNION ALL SELECT 'src_product', 'missing_product_id', NULL
    FROM src_product WHERE product_id IS NULL
    UNION ALL SELECT 'src_category', 'missing_category_id', NULL
    FROM tidy_category_rows WHERE category_id IS NULL AND NOT is_update
)
SELECT table_name, reject_reason, count(*) AS row_count, coalesce(sum(value), 0) AS total
FROM checked WHERE reject_reason IS NOT NULL GROUP BY ALL
