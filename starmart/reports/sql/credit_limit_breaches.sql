-- Runs of ledger days with a balance above the limit of that day.
WITH limits AS (
    SELECT customer_id, coalesce(effective_date, DATE '0001-01-01') AS since, credit_limit
    FROM customer_states
),
days AS (
    SELECT l.customer_id, date, balance - credit_limit AS excess,
           row_number() OVER account AS day_number, lead(date) OVER account AS next_date
    FROM ledger l ASOF JOIN limits c ON c.customer_id = l.customer_id AND l.date >= c.since
    WINDOW account AS (PARTITION BY l.customer_id ORDER BY date)
)
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(*) AS ledger_days,
       max(excess) AS peak_excess, last(next_date ORDER BY date) AS cleared_on
FROM (SELECT *, day_number - row_number() OVER (PARTITION BY customer_id ORDER BY date) AS run
      FROM days WHERE excess > 0)
GROUP BY customer_id, run
