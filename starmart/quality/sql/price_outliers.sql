-- Lines priced more than three times above or below their product's lower median.
WITH priced AS (SELECT * FROM lines WHERE product_id IS NOT NULL AND unit_price > 0),
medians AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT order_id, line_number, product_id, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE greatest(unit_price, median_price) > 3 * least(unit_price, median_price)::DECIMAL(38, 2)
