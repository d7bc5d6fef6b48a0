-- Exponential smoothing of each product's monthly units, one month per step.
WITH RECURSIVE monthly AS MATERIALIZED (
    SELECT product_id, year(order_date) * 12 + month(order_date) AS month, sum(quantity)::DOUBLE AS units
    FROM sales WHERE order_date IS NOT NULL AND product_sk IS NOT NULL GROUP BY ALL
),
steps(product_id, month, months, level, error) AS (
    SELECT product_id, min(month), 1, arg_min(units, month), 0::DOUBLE FROM monthly GROUP BY product_id
    UNION ALL
    SELECT s.product_id, s.month + 1, months + 1, level + 0.3 * (coalesce(units, 0) - level),
           error + abs(coalesce(units, 0) - level)
    FROM steps s LEFT JOIN monthly m ON m.product_id = s.product_id AND m.month = s.month + 1
    WHERE s.month < (SELECT max(month) FROM monthly)
)
SELECT product_id, months, level AS forecast, error / nullif(months - 1, 0) AS mean_absolute_error
FROM steps WHERE month = (SELECT max(month) FROM monthly)
