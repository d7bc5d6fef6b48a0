-- Sales per month and customer country.
SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
       month(order_date)::INT AS month, coalesce(country, 'UNKNOWN') AS country,
       count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(line_total) AS revenue
FROM sales LEFT JOIN customers USING (customer_sk)
GROUP BY ALL
