-- The catalogue ranked by revenue, in classes by cumulative share.
WITH ranked AS (
    SELECT product_id, row_number() OVER best AS position, revenue,
           sum(revenue) OVER best AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM (SELECT product_id, coalesce(sum(line_total), 0) AS revenue
          FROM products LEFT JOIN lines USING (product_id) GROUP BY ALL)
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
