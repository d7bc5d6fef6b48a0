-- Twenty iterations of weighted PageRank over products that share at least three baskets.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.product_id AS giver, b.product_id AS taker,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY a.product_id, b.product_id
    HAVING count(*) >= 3
),
ranks(iteration, product_id, neighbours, score) AS (
    SELECT 0, giver, count(*), 1 / count(*) OVER () FROM links GROUP BY giver
    UNION ALL
    SELECT iteration + 1, taker, count(*),
           0.15 / (SELECT count(DISTINCT giver) FROM links) + 0.85 * sum(score * share)
    FROM ranks JOIN links ON giver = product_id
    WHERE iteration < 20
    GROUP BY iteration, taker
)
SELECT product_id, neighbours, score FROM ranks WHERE iteration = 20
