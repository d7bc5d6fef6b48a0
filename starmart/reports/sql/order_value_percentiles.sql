-- Exact percentiles of each month's order values.
SELECT month, len(ordered) AS order_count,
       ordered[(50 * order_count + 99) // 100] AS p50,
       ordered[(90 * order_count + 99) // 100] AS p90,
       ordered[(99 * order_count + 99) // 100] AS p99,
       ordered[order_count] AS max_value
FROM (SELECT date_trunc('month', order_date)::DATE AS month, list_sort(list(value)) AS ordered
      FROM (SELECT order_id, order_date, sum(line_total) AS value FROM sales GROUP BY ALL)
      GROUP BY month)
