-- Both facts at every level of the calendar.
WITH entries AS (
    SELECT fact, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
           day(date)::INT AS day, amount
    FROM (SELECT 'sales' AS fact, order_date AS date, line_total AS amount FROM sales
          UNION ALL SELECT 'payments', payment_date, amount FROM payments)
)
SELECT fact, CASE grouping(quarter, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
                                                WHEN 3 THEN 'quarter' ELSE 'year' END AS level,
       year, quarter, month, day, count(*) AS row_count, sum(amount) AS total
FROM entries
GROUP BY fact, year, ROLLUP (quarter, month, day)
UNION ALL
SELECT fact, 'total', NULL, NULL, NULL, NULL, count(amount), coalesce(sum(amount), 0)
FROM (VALUES ('sales'), ('payments')) AS facts(fact) LEFT JOIN entries USING (fact)
GROUP BY fact
