-- Payments per quarter and customer country.
SELECT year(payment_date)::INT AS year, quarter(payment_date)::INT AS quarter,
       coalesce(country, 'UNKNOWN') AS country, count(*) AS payment_count, sum(amount) AS paid
FROM payments LEFT JOIN customers USING (customer_id)
GROUP BY ALL
