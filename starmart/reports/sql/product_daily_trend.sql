-- Daily units per product with trailing totals over calendar days.
SELECT product_id, date, quantity,
       sum(quantity) OVER (days RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS quantity_7d,
       sum(quantity) OVER (days RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS quantity_28d
FROM (SELECT product_id, order_date AS date, sum(quantity)::BIGINT AS quantity
      FROM sales WHERE order_date IS NOT NULL AND product_sk IS NOT NULL GROUP BY ALL)
WINDOW days AS (PARTITION BY product_id ORDER BY date)
