-- The faults of the inherited customer dimension.
WITH versions AS (
    SELECT *, if(customer_id IS NULL, NULL, lead(valid_from) OVER history) AS next_from
    FROM (SELECT DISTINCT * FROM stored_customer_dim)
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from, customer_sk)
),
counts(check_name, violations) AS (
    SELECT 'null_key', count(*) FROM stored_customer_dim WHERE customer_sk IS NULL
    UNION ALL SELECT 'repeated_key', count(*)
    FROM (SELECT 1 FROM stored_customer_dim GROUP BY customer_sk HAVING count(customer_sk) > 1)
    UNION ALL SELECT 'null_member', count(*) FROM versions WHERE customer_id IS NULL
    UNION ALL SELECT 'empty_interval', count(*) FROM versions WHERE valid_to <= valid_from
    UNION ALL SELECT 'flag_mismatch', count(*) FROM versions WHERE is_current != (valid_to IS NULL)
    UNION ALL SELECT 'current_count', count(customer_id)
    FROM (SELECT customer_id FROM versions GROUP BY customer_id HAVING sum(is_current::INT) != 1)
    UNION ALL SELECT 'overlap', count(next_from) FROM versions
    WHERE valid_to IS NULL OR valid_to > next_from
    UNION ALL SELECT 'gap', count(*) FROM versions WHERE valid_to < next_from
)
SELECT *, violations = 0 AS passed FROM counts
