-- The rows and money of each month that arrived after it had ended.
WITH entries(fact, date, amount, received_on) AS (
    SELECT 'sales', order_date, line_total, received_at::DATE FROM sales WHERE order_date IS NOT NULL
    UNION ALL SELECT 'payments', payment_date, amount, received_at::DATE FROM payments
)
SELECT fact, date_trunc('month', date)::DATE AS month, count(*) AS row_count, sum(amount) AS total,
       count(*) FILTER (is_late) AS late_count,
       coalesce(sum(amount) FILTER (is_late), 0) AS late_total,
       (max(received_on - date) FILTER (is_late))::INT AS max_delay_days
FROM (SELECT *, date_trunc('month', received_on) > date_trunc('month', date) AS is_late FROM entries)
GROUP BY fact, month
