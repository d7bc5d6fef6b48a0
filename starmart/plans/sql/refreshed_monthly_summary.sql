-- The monthly product summary of all rows, compared with that of the rows before 2025-06-15.
WITH early_headers AS (
    SELECT * FROM order_header WHERE received_at < TIMESTAMP '2025-06-15'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_seq DESC) = 1
),
both_times AS (
    SELECT order_date, product_id, line_total, true AS is_now FROM sales
    UNION ALL
    SELECT order_date, product_id, line_total, false
    FROM lines l LEFT JOIN early_headers USING (order_id)
    WHERE l.received_at < TIMESTAMP '2025-06-15'
)
SELECT date_trunc('month', order_date)::DATE AS month, product_id,
       count(*) FILTER (is_now) AS line_count,
       coalesce(sum(line_total) FILTER (is_now), 0) AS revenue,
       CASE WHEN bool_and(is_now) THEN 'inserted'
            WHEN line_count = 0 THEN 'deleted'
            WHEN 2 * line_count != count(*) OR 2 * revenue != sum(line_total) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM both_times
GROUP BY month, product_id
