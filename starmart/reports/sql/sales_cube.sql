-- Sales and distinct orders for every subset of year, country and category.
SELECT grouping(year, country, category_id)::INT AS rolled_up, year, country, category_id,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, sum(line_total) AS revenue
FROM (SELECT s.*, year(order_date)::INT AS year, coalesce(c.country, 'UNKNOWN') AS country
      FROM sales s LEFT JOIN customers c USING (customer_sk))
GROUP BY CUBE (year, country, category_id)
HAVING count(*) > 0
