-- Views that the definitions share: cleaned sources, first-load dimensions and facts.
WITH tidy_customer_rows AS (
    SELECT * EXCLUDE (name, city, country),
           nullif(trim(regexp_replace(
               COLUMNS(['name', 'city', 'country']), '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' '), '')
    FROM (SELECT * FROM src_customer UNION ALL BY NAME SELECT * FROM customer_update)
),
tidy_product_rows AS (
    SELECT * EXCLUDE (name, supplier, category_id),
           nullif(trim(regexp_replace(
               COLUMNS(['name', 'supplier', 'category_id']), '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' '), '')
    FROM (SELECT *, false AS is_update FROM src_product UNION ALL SELECT *, true FROM product_update)
),
tidy_category_rows AS (
    SELECT * EXCLUDE (category_id, description),
           nullif(trim(regexp_replace(
               COLUMNS(['category_id', 'description']), '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' '), '')
    FROM (SELECT *, false AS is_update FROM src_category UNION ALL SELECT *, true FROM category_update)
),
-- One state per customer and effective date. That of the first extract has no date.
customer_states AS (
    SELECT customer_id, coalesce(name, 'UNKNOWN') AS name, coalesce(city, 'UNKNOWN') AS city,
           coalesce(country, 'UNKNOWN') AS country,
           CASE WHEN credit_limit < 0 THEN 0 ELSE credit_limit END AS credit_limit, effective_date
    FROM tidy_customer_rows
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY src_seq DESC) = 1
),
product_states AS (
    SELECT product_id, coalesce(name, 'UNKNOWN') AS name, coalesce(supplier, 'UNKNOWN') AS supplier,
           category_id, sale_price, is_update
    FROM tidy_product_rows
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, is_update ORDER BY src_seq DESC) = 1
),
category_states AS (
    SELECT category_id, coalesce(description, 'UNKNOWN') AS description, is_update
    FROM tidy_category_rows
    WHERE category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_id, is_update ORDER BY src_seq DESC) = 1
),
customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, * EXCLUDE (effective_date)
    FROM customer_states WHERE effective_date IS NULL
),
-- One version for each customer state that differs from the one before it.
customer_versions AS (
    SELECT row_number() OVER (ORDER BY effective_date NULLS FIRST, customer_id) AS customer_sk,
           * EXCLUDE (effective_date),
           lead(effective_date) OVER history IS NULL AS is_current,
           if(row_number() OVER history = 1, DATE '1900-01-01', effective_date) AS valid_from,
           lead(effective_date) OVER history AS valid_to
    FROM (SELECT * FROM customer_states
          QUALIFY (name, city, country, credit_limit) IS DISTINCT FROM
                  lag((name, city, country, credit_limit))
                      OVER (PARTITION BY customer_id ORDER BY effective_date NULLS FIRST))
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_date NULLS FIRST)
),
products AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * EXCLUDE (is_update)
    FROM product_states WHERE NOT is_update
),
categories AS (
    SELECT row_number() OVER (ORDER BY category_id) AS category_sk, * EXCLUDE (is_update)
    FROM category_states WHERE NOT is_update
),
-- The members after the later extracts: old ones keep their keys, new ones follow in id order.
merged_products AS (
    SELECT dense_rank() OVER (ORDER BY old.product_sk NULLS LAST, product_id) AS product_sk,
           state.* EXCLUDE (is_update)
    FROM product_states state LEFT JOIN products old USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY is_update DESC) = 1
),
merged_categories AS (
    SELECT dense_rank() OVER (ORDER BY old.category_sk NULLS LAST, category_id) AS category_sk,
           state.* EXCLUDE (is_update)
    FROM category_states state LEFT JOIN categories old USING (category_id)
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY is_update DESC) = 1
),
headers AS (
    SELECT * FROM order_header
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_seq DESC) = 1
),
lines AS (
    SELECT *, quantity * unit_price::DECIMAL(38, 2) AS line_total
    FROM order_line
    WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
),
payments AS (
    SELECT * FROM payment
    WHERE payment_id IS NOT NULL AND payment_date IS NOT NULL AND amount IS NOT NULL
),
-- Each line with its header and first-load keys. A key is null where its member is unknown.
sales AS (
    SELECT l.*, h.customer_id, h.order_date, c.customer_sk, p.product_sk, g.category_sk, g.category_id
    FROM lines l
    LEFT JOIN headers h ON h.order_id = l.order_id
    LEFT JOIN customers c ON c.customer_id = if(h.order_date IS NULL, NULL, h.customer_id)
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN categories g ON g.category_id = p.category_id
),
fact_entries(table_name, customer_id, date, amount) AS (
    SELECT 'fact_sales', customer_id, order_date, line_total FROM sales
    UNION ALL SELECT 'fact_payments', customer_id, payment_date, amount FROM payments
),
active_dates AS (
    SELECT order_date AS date FROM headers WHERE order_date IS NOT NULL
    UNION SELECT payment_date FROM payments
),
ledger AS (
    SELECT customer_id, date, sum(revenue) AS revenue, sum(paid) AS paid,
           sum(sum(revenue - paid)) OVER (PARTITION BY customer_id ORDER BY date) AS balance
    FROM (SELECT customer_id, order_date AS date, line_total AS revenue, 0 AS paid FROM sales
          UNION ALL SELECT customer_id, payment_date, 0, amount FROM payments)
    WHERE date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
    GROUP BY customer_id, date
),
-- Orders and receipts laid end to end per customer, oldest first, and where the two overlap.
owed AS (
    SELECT customer_id, order_id, order_date, sum(line_total) AS size,
           sum(sum(line_total)) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS upto
    FROM sales WHERE customer_sk IS NOT NULL
    GROUP BY customer_id, order_id, order_date
),
received AS (
    SELECT customer_id, payment_id, payment_date, sum(amount) AS size,
           sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS upto
    FROM payments WHERE amount > 0
    GROUP BY customer_id, payment_id, payment_date
),
allocations AS (
    SELECT customer_id, order_id, order_date, payment_id, payment_date,
           least(o.upto, r.upto) - greatest(o.upto - o.size, r.upto - r.size) AS allocated
    FROM owed o JOIN received r USING (customer_id)
    WHERE allocated > 0
),
-- The text of the two side systems, typed.
typed_branch_lines AS (
    WITH plain AS (
        SELECT row_id,
               regexp_extract(COLUMNS(['order_ref', 'line_no', 'product_code', 'qty']),
                              '^ *([+-]?[0-9]+) *$', 1),
               regexp_extract(price, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS price,
               regexp_extract(sold_on, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS sold_on
        FROM branch_line
    )
    SELECT row_id, try_cast(order_ref AS BIGINT) AS order_id, try_cast(line_no AS INT) AS line_number,
           try_cast(product_code AS BIGINT) AS product_id, try_cast(qty AS INT) AS quantity,
           try_cast(price AS DECIMAL(18, 2)) AS unit_price,
           if(sold_on >= '0001', try_cast(sold_on AS DATE), NULL) AS order_date,
           (list_count([order_ref, line_no, product_code, qty, price, sold_on])
            - list_count([order_id, line_number, product_id, quantity, sign(unit_price), day(order_date)])
           )::INT AS bad_values
    FROM plain
),
till_lines AS (
    WITH text_lines AS (
        SELECT unnest(string_split_regex(raw_line, '[\r\n]')) AS line,
               '^("[^"]*"|[^",]*),("[^"]*"|[^",]*),("[^"]*"|[^",]*),("[^"]*"|[^",]*)$' AS shape
        FROM payment_csv
    ),
    split AS (
        SELECT regexp_matches(line, shape) AS well_formed,
               [trim(replace(field, '"', ''), ' ') FOR field IN [
                   regexp_extract(line, shape, 1), regexp_extract(line, shape, 2),
                   regexp_extract(line, shape, 3), regexp_extract(line, shape, 4)]] AS f
        FROM text_lines WHERE line NOT IN ('', 'payment_id,customer_id,payment_date,amount')
    ),
    typed AS (
        SELECT well_formed,
               try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS payment_id,
               try_cast(regexp_extract(f[2], '^[+-]?[0-9]+$') AS BIGINT) AS customer_id,
               if(f[3] >= '0001', try_cast(regexp_extract(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE), NULL)
                   AS payment_date,
               try_cast(regexp_extract(f[4], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 2)) AS amount
        FROM split
    )
    SELECT CASE WHEN NOT well_formed THEN 'malformed'
                WHEN payment_id IS NULL OR payment_date IS NULL OR amount IS NULL THEN 'rejected'
                ELSE 'loaded' END AS status,
           * EXCLUDE (well_formed)
    FROM typed
),
basket_items AS (
    SELECT DISTINCT order_id, product_id FROM lines JOIN products USING (product_id)
),
-- Every value of the six source tables as text, and the names of their columns.
source_values AS (
    SELECT 'src_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_customer)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'src_product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_product)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'src_category', * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_category)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_header', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_header)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_line', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_line)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'payment', * FROM (SELECT COLUMNS(*)::VARCHAR FROM payment)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
source_columns AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES
        ('src_customer', 'customer_id name city country credit_limit src_seq'),
        ('src_product', 'product_id name supplier category_id sale_price src_seq'),
        ('src_category', 'category_id description src_seq'),
        ('order_header', 'order_id customer_id order_date src_seq received_at'),
        ('order_line', 'order_id line_number product_id quantity unit_price received_at'),
        ('payment', 'payment_id customer_id payment_date amount received_at')
    ) AS listed(table_name, names)
)
