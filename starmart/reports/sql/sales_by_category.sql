-- Sales per listed category, also without any, and of all other products together.
SELECT category_id, coalesce(description, 'UNKNOWN') AS description,
       count(DISTINCT product_sk) AS products_sold, count(order_id) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(line_total), 0) AS revenue
FROM sales FULL JOIN categories USING (category_id)
GROUP BY ALL
