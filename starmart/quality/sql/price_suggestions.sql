-- Lines that lack only a valid price, with their product's lower median or else its list price.
WITH medians AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median
    FROM lines WHERE unit_price > 0 GROUP BY product_id
)
SELECT order_id, line_number, product_id, quantity, unit_price,
       coalesce(median, sale_price) AS suggested_price,
       CASE WHEN median IS NOT NULL THEN 'median' WHEN sale_price IS NOT NULL THEN 'list' END AS basis
FROM order_line
LEFT JOIN medians USING (product_id)
LEFT JOIN (SELECT * FROM products WHERE sale_price > 0) USING (product_id)
WHERE order_id IS NOT NULL AND quantity > 0 AND (unit_price >= 0) IS NOT TRUE
