-- Each category's yearly change in revenue, split by cause.
WITH yearly AS (
    SELECT year(order_date)::INT AS year, category_id, product_id, sum(quantity) AS quantity,
           sum(line_total) AS revenue
    FROM sales WHERE order_date IS NOT NULL AND product_sk IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT coalesce(late.year, early.year + 1) AS year,
           coalesce(late.category_id, early.category_id) AS category_id,
           late.revenue, early.revenue AS old_revenue,
           (early.revenue * 100)::HUGEINT * (late.quantity - early.quantity) AS cents,
           (sign(cents) * ((2 * abs(cents) + early.quantity) // (2 * early.quantity)))::DECIMAL(36, 0)
               * 0.01 AS volume
    FROM yearly late
    FULL JOIN yearly early ON early.product_id = late.product_id AND early.year + 1 = late.year
)
SELECT year, category_id, coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(revenue - old_revenue - volume), 0) AS price_effect,
       coalesce(sum(revenue) FILTER (old_revenue IS NULL), 0) AS new_revenue,
       coalesce(sum(old_revenue) FILTER (revenue IS NULL), 0) AS lost_revenue
FROM compared
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
GROUP BY year, category_id
