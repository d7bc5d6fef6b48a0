-- The product dimension with a placeholder, under the next keys, for each unlisted product sold.
SELECT *, 'unchanged' AS action FROM products
UNION ALL
SELECT (SELECT count(*) FROM products) + row_number() OVER (ORDER BY product_id), product_id,
       'UNKNOWN', 'UNKNOWN', NULL, NULL, 'inserted'
FROM (SELECT DISTINCT product_id FROM sales WHERE product_id IS NOT NULL AND product_sk IS NULL)
UNION ALL SELECT -1, NULL, 'UNKNOWN', 'UNKNOWN', NULL, NULL, 'unchanged'
