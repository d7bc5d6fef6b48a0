-- Sales by the customer's place on the order date. A customer's first state covers all before it.
WITH places AS (
    SELECT customer_id, country, city,
           if(row_number() OVER (PARTITION BY customer_id ORDER BY effective_date NULLS FIRST) = 1,
              DATE '0001-01-01', effective_date) AS since
    FROM customer_states
)
SELECT coalesce(country, 'UNKNOWN') AS country, coalesce(city, 'UNKNOWN') AS city,
       count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(line_total) AS revenue
FROM sales s ASOF LEFT JOIN places p ON p.customer_id = s.customer_id AND s.order_date >= p.since
GROUP BY ALL
