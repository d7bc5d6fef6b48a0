-- Sales per supplier beside their value at list price.
SELECT coalesce(supplier, 'UNKNOWN') AS supplier, count(*) AS line_count,
       sum(l.quantity)::BIGINT AS quantity, sum(line_total) AS revenue,
       coalesce(sum(l.quantity * sale_price::DECIMAL(38, 2)) FILTER (sale_price > 0), 0) AS list_value,
       count(*) FILTER (sale_price > 0 AND unit_price < sale_price) AS discounted_lines,
       (sum(line_total) FILTER (sale_price > 0))::DOUBLE / nullif(list_value, 0)::DOUBLE AS realisation
FROM lines l LEFT JOIN products USING (product_id)
GROUP BY 1
