-- The tills' distinct usable payments under the keys of a first load.
SELECT payment_id, coalesce(customer_sk, -1) AS customer_sk,
       strftime(payment_date, '%Y%m%d')::INT AS date_sk, amount, year(payment_date)::INT AS year
FROM (SELECT DISTINCT * FROM till_lines WHERE status = 'loaded') LEFT JOIN customers USING (customer_id)
