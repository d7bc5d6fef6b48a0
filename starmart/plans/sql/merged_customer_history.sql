-- The inherited history after the customer extract is applied on 2024-01-01.
WITH stored AS (SELECT DISTINCT * FROM stored_customer_dim),
current_versions AS (
    SELECT * FROM stored WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
),
opening AS (
    SELECT c.* EXCLUDE (customer_sk), v.customer_sk AS closes
    FROM customers c LEFT JOIN current_versions v ON v.customer_id = c.customer_id
    WHERE v.customer_sk IS NULL
       OR (v.valid_from < DATE '2024-01-01'
           AND (c.name, c.city, c.country, c.credit_limit)
               IS DISTINCT FROM (v.name, v.city, v.country, v.credit_limit))
)
SELECT s.* REPLACE (s.is_current AND closes IS NULL AS is_current,
                    if(closes IS NULL, s.valid_to, DATE '2024-01-01') AS valid_to)
FROM stored s LEFT JOIN opening ON closes = s.customer_sk
UNION ALL
SELECT (SELECT coalesce(max(customer_sk), 0) FROM stored) + row_number() OVER (ORDER BY customer_id),
       * EXCLUDE (closes), true,
       if(customer_id IN (SELECT customer_id FROM stored), DATE '2024-01-01', DATE '1900-01-01'), NULL
FROM opening
