-- Monthly revenue per category, to date within the year and against a year before.
WITH monthly AS (
    SELECT category_id, date_trunc('month', order_date)::DATE AS month, sum(line_total) AS revenue
    FROM sales WHERE order_date IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT category_id,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM monthly))::DATE,
           0
    FROM (SELECT DISTINCT category_id FROM monthly)
),
series AS (
    SELECT category_id, month, sum(revenue) AS revenue
    FROM (SELECT * FROM monthly UNION ALL SELECT * FROM grid) GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY category_id, year(month) ORDER BY month) AS year_to_date,
       lag(revenue, 12) OVER (PARTITION BY category_id ORDER BY month) AS year_before,
       (revenue - year_before)::DOUBLE / nullif(year_before, 0)::DOUBLE AS growth
FROM series
