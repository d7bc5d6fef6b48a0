-- Each rejected line and payment, with the first correction that makes it acceptable.
WITH line_fixes AS (
    SELECT bad.received_at AS came_at, c.*,
           (c.order_id IS NOT NULL AND c.quantity > 0 AND c.unit_price >= 0) IS TRUE AS usable
    FROM (SELECT *, row_number() OVER () AS row_id FROM order_line
          WHERE (order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0) IS NOT TRUE) bad
    LEFT JOIN line_correction c
      ON old_received_at = bad.received_at
     AND old_order_id IS NOT DISTINCT FROM bad.order_id
     AND old_line_number IS NOT DISTINCT FROM bad.line_number
     AND old_product_id IS NOT DISTINCT FROM bad.product_id
     AND old_quantity IS NOT DISTINCT FROM bad.quantity
     AND old_unit_price IS NOT DISTINCT FROM bad.unit_price
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY usable DESC, c.received_at, src_seq DESC) = 1
),
payment_fixes AS (
    SELECT bad.received_at AS came_at, c.*,
           c.payment_id IS NOT NULL AND c.payment_date IS NOT NULL AND c.amount IS NOT NULL AS usable
    FROM (SELECT *, row_number() OVER () AS row_id FROM payment
          WHERE payment_id IS NULL OR payment_date IS NULL OR amount IS NULL) bad
    LEFT JOIN payment_correction c
      ON old_received_at = bad.received_at
     AND old_payment_id IS NOT DISTINCT FROM bad.payment_id
     AND old_customer_id IS NOT DISTINCT FROM bad.customer_id
     AND old_payment_date IS NOT DISTINCT FROM bad.payment_date
     AND old_amount IS NOT DISTINCT FROM bad.amount
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY usable DESC, c.received_at, src_seq DESC) = 1
)
SELECT 'fact_sales' AS table_name, came_at AS received_at, 'loaded' AS status, f.src_seq,
       f.order_id AS record_id, coalesce(customer_sk, -1) AS customer_sk,
       coalesce(product_sk, -1) AS product_sk, coalesce(category_sk, -1) AS category_sk,
       coalesce(strftime(order_date, '%Y%m%d')::INT, -1) AS date_sk,
       (quantity * unit_price::DECIMAL(38, 2))::DECIMAL(18, 2) AS amount
FROM line_fixes f
LEFT JOIN headers h ON h.order_id = f.order_id
LEFT JOIN customers c ON c.customer_id = if(h.order_date IS NULL, NULL, h.customer_id)
LEFT JOIN products p ON p.product_id = f.product_id
LEFT JOIN categories g ON g.category_id = p.category_id
WHERE usable
UNION ALL
SELECT 'fact_payments', came_at, 'loaded', src_seq, payment_id, coalesce(customer_sk, -1), NULL, NULL,
       strftime(payment_date, '%Y%m%d')::INT, amount
FROM payment_fixes LEFT JOIN customers USING (customer_id)
WHERE usable
UNION ALL
SELECT table_name, came_at, if(src_seq IS NULL, 'waiting', 'refused'),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT 'fact_sales' AS table_name, came_at, src_seq FROM line_fixes WHERE NOT usable
      UNION ALL SELECT 'fact_payments', came_at, src_seq FROM payment_fixes WHERE NOT usable)
