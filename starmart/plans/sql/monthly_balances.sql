-- Each known customer's account in every month from its first entry to the close of 2025.
WITH entries AS (SELECT *, date_trunc('month', date)::DATE AS month FROM ledger),
months AS (
    SELECT customer_id,
           unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM entries GROUP BY customer_id
),
flows AS (
    SELECT customer_id, month, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(paid), 0) AS paid
    FROM months LEFT JOIN entries USING (customer_id, month) GROUP BY ALL
)
SELECT customer_id, month, sum(revenue - paid) OVER so_far - revenue + paid AS opening_balance,
       revenue, paid, sum(revenue - paid) OVER so_far AS closing_balance, year(month)::INT AS year
FROM flows WINDOW so_far AS (PARTITION BY customer_id ORDER BY month)
