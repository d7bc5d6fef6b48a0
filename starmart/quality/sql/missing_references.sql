-- Ids that source rows refer to but their own table lacks.
WITH dangling(reference, missing_id) AS (
    SELECT 'order_line.order_id', order_id::VARCHAR
    FROM order_line ANTI JOIN headers USING (order_id)
    UNION ALL SELECT 'order_line.product_id', product_id::VARCHAR
    FROM order_line ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_header.customer_id', customer_id::VARCHAR
    FROM headers ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'payment.customer_id', customer_id::VARCHAR
    FROM payment ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'src_product.category_id', category_id
    FROM products ANTI JOIN categories USING (category_id)
)
SELECT reference, missing_id, count(*) AS row_count
FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
