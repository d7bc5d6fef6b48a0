-- Payments per customer key and date key.
SELECT coalesce(customer_sk, -1) AS customer_sk, strftime(payment_date, '%Y%m%d')::INT AS date_sk,
       count(*) AS payment_count, sum(amount) AS paid
FROM payments LEFT JOIN customers USING (customer_id)
GROUP BY ALL
