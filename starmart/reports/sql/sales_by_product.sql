-- Sales per listed product, and of all others together.
SELECT p.product_id, coalesce(p.name, 'UNKNOWN') AS name, count(DISTINCT order_id) AS order_count,
       count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(line_total) AS revenue
FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY ALL
