-- The inherited versions that survive, each ending where the next begins.
WITH survivors AS (
    SELECT * FROM stored_customer_dim WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY customer_sk DESC) = 1
)
SELECT customer_sk, customer_id, valid_from, next_from AS valid_to, next_from IS NULL AS is_current,
       (s.valid_to IS DISTINCT FROM next_from) OR s.is_current != (next_from IS NULL) AS repaired
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS next_from
      FROM survivors) s
