-- Unpaid revenue at the end of 2025 by age.
WITH days AS (
    SELECT customer_id, date, DATE '2025-12-31' - date AS age,
           least(revenue, sum(revenue) OVER (PARTITION BY customer_id ORDER BY date)
                          - greatest(sum(paid) OVER (PARTITION BY customer_id), 0)) AS unpaid
    FROM ledger WHERE date <= DATE '2025-12-31'
)
SELECT customer_id, sum(unpaid) AS outstanding,
       sum(if(age <= 30, unpaid, 0)) AS days_0_30,
       sum(if(age BETWEEN 31 AND 60, unpaid, 0)) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, unpaid, 0)) AS days_61_90,
       sum(if(age > 90, unpaid, 0)) AS days_over_90,
       min(date) AS oldest_open_date
FROM days WHERE unpaid > 0
GROUP BY customer_id
