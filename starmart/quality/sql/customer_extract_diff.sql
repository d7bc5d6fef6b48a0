-- Where the customer extract and the current versions of the inherited dimension differ.
WITH stored AS (
    SELECT * FROM stored_customer_dim WHERE is_current AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
),
compared AS (
    SELECT customer_id, s.customer_sk,
           CASE WHEN c.customer_id IS NULL THEN 'lost'
                WHEN s.customer_id IS NOT NULL THEN 'changed'
                WHEN customer_id IN (SELECT customer_id FROM stored_customer_dim) THEN 'returned'
                ELSE 'new' END AS difference,
           concat_ws(',', if(c.name IS DISTINCT FROM s.name, 'name', NULL),
                     if(c.city IS DISTINCT FROM s.city, 'city', NULL),
                     if(c.country IS DISTINCT FROM s.country, 'country', NULL),
                     if(c.credit_limit IS DISTINCT FROM s.credit_limit, 'credit_limit', NULL)) AS unequal
    FROM customers c FULL JOIN stored s USING (customer_id)
)
SELECT customer_id, customer_sk, difference, if(difference = 'changed', unequal, NULL) AS attributes
FROM compared WHERE difference != 'changed' OR unequal != ''
