-- Pairs of products that share at least three baskets.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
