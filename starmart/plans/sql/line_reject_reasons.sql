-- Every order line with the first rule that it breaks.
SELECT * EXCLUDE (received_at),
       CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_unit_price' END AS reject_reason
FROM order_line
