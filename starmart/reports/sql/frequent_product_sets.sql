-- Sets of products in at least five baskets and 0.05% of all, grown one product at a time.
WITH RECURSIVE sets(product_ids, orders) AS (
    SELECT [product_id], list(order_id) FROM basket_items GROUP BY product_id
    UNION ALL
    SELECT list_append(product_ids, product_id), list(order_id)
    FROM (SELECT product_ids, unnest(orders) AS order_id FROM sets) JOIN basket_items USING (order_id)
    WHERE product_id > product_ids[-1]
    GROUP BY product_ids, product_id
    HAVING count(*) >= 5 AND count(*) * 2000 >= (SELECT count(DISTINCT order_id) FROM basket_items)
)
SELECT product_ids, len(product_ids)::INT AS set_size, len(orders) AS basket_count
FROM sets WHERE len(product_ids) >= 2
