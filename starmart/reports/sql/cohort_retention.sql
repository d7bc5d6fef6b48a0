-- Active customers and revenue per cohort and month since its first.
WITH joined AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM sales WHERE customer_sk IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM joined GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, sum(line_total) AS revenue,
       active_customers / cohort_size AS retention
FROM joined JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
