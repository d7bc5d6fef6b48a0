-- The five products with the most revenue in each year and category.
SELECT year, category_id, row_number() OVER (peers ORDER BY revenue DESC, product_id)::INT AS position,
       product_id, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER peers, 0)::DOUBLE AS share
FROM (SELECT year(order_date)::INT AS year, category_id, product_id, sum(line_total) AS revenue
      FROM sales WHERE order_date IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL)
WINDOW peers AS (PARTITION BY year, category_id)
QUALIFY position <= 5
