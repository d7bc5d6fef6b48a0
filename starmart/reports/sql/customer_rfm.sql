-- Recency, frequency and revenue of each buyer, scored by quintile.
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INT AS recency_days,
             count(DISTINCT order_id) AS order_count, sum(line_total) AS revenue
      FROM sales WHERE customer_sk IS NOT NULL AND order_date <= DATE '2025-12-31'
      GROUP BY customer_id)
