-- Sales per year and listed category.
SELECT year(order_date)::INT AS year, category_id, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, sum(line_total) AS revenue
FROM sales
GROUP BY ALL
