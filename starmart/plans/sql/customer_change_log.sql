-- Each attribute of a customer state that differs from the state before it.
SELECT customer_id, effective_date, attribute, lag(value) OVER states AS old_value,
       value AS new_value
FROM (SELECT * REPLACE (credit_limit::VARCHAR AS credit_limit) FROM customer_states)
     UNPIVOT INCLUDE NULLS (value FOR attribute IN (name, city, country, credit_limit))
WINDOW states AS (PARTITION BY customer_id, attribute ORDER BY effective_date NULLS FIRST)
QUALIFY row_number() OVER states > 1 AND old_value IS DISTINCT FROM new_value
