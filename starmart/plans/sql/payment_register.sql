-- The winning delivery of each payment.
SELECT *, min(received_at) OVER (PARTITION BY payment_id) AS first_received_at
FROM payments
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY received_at DESC, amount DESC, payment_date DESC, customer_id DESC NULLS LAST) = 1
