-- Month-end receivables per country in days of the month's sales.
WITH days AS (
    SELECT country, date_trunc('month', date)::DATE AS month, revenue, paid
    FROM ledger JOIN customers USING (customer_id)
),
grid AS (
    SELECT country,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM days))::DATE,
           0, 0
    FROM (SELECT DISTINCT country FROM days)
)
SELECT *, sum(revenue - paid) OVER (PARTITION BY country ORDER BY month) AS receivables,
       receivables::DOUBLE / nullif(revenue, 0)::DOUBLE * day(last_day(month)) AS days_outstanding
FROM (SELECT country, month, sum(revenue) AS revenue, sum(paid) AS paid
      FROM (SELECT * FROM days UNION ALL SELECT * FROM grid) GROUP BY ALL)
