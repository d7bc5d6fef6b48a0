-- The payments fact of a first load.
SELECT payment_id, coalesce(customer_sk, -1) AS customer_sk,
       strftime(payment_date, '%Y%m%d')::INT AS date_sk, amount, year(payment_date)::INT AS year
FROM payments LEFT JOIN customers USING (customer_id)
