-- Payments whose predecessor of the same customer and amount has another id and is within 3 days.
SELECT *, lag(payment_id) OVER alike AS previous_payment_id,
       (payment_date - lag(payment_date) OVER alike)::INT AS days_apart
FROM (SELECT DISTINCT payment_id, customer_id, payment_date, amount
      FROM payments WHERE customer_id IS NOT NULL AND amount > 0)
WINDOW alike AS (PARTITION BY customer_id, amount ORDER BY payment_date, payment_id)
QUALIFY previous_payment_id != payment_id AND days_apart <= 3
