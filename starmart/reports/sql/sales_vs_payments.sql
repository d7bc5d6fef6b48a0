-- Revenue, payments and the latest credit limit per customer.
WITH latest AS (
    SELECT * FROM customer_states
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC NULLS LAST) = 1
),
entries(customer_id, billed, received) AS (
    SELECT if(order_date IS NULL, NULL, customer_id), line_total, 0 FROM sales
    UNION ALL SELECT customer_id, 0, amount FROM payments
)
SELECT c.customer_id, sum(billed) AS revenue, sum(received) AS paid, revenue - paid AS balance,
       credit_limit
FROM entries e LEFT JOIN latest c ON c.customer_id = e.customer_id
GROUP BY c.customer_id, credit_limit
