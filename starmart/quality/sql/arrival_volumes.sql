-- Each feed's rows per day, judged by the median of the same weekday in the five weeks before.
WITH arrivals AS (
    SELECT 'order_header' AS table_name, received_at::DATE AS day FROM order_header
    UNION ALL SELECT 'order_line', received_at::DATE FROM order_line
    UNION ALL SELECT 'payment', received_at::DATE FROM payment
),
days AS (
    SELECT table_name,
           unnest(generate_series(min(day), (SELECT max(day) FROM arrivals), INTERVAL 1 DAY))::DATE AS day
    FROM arrivals GROUP BY table_name
),
daily AS (
    SELECT table_name, day, count(arrivals.day) AS row_count
    FROM days LEFT JOIN arrivals USING (table_name, day) GROUP BY table_name, day
),
compared AS (
    SELECT d.table_name, d.day AS received_date, d.row_count,
           if(count(e.day) = 5, list_sort(list(e.row_count))[3], NULL) AS usual_count
    FROM daily d
    LEFT JOIN daily e ON e.table_name = d.table_name AND d.day - e.day IN (7, 14, 21, 28, 35)
    GROUP BY d.table_name, d.day, d.row_count
)
SELECT *, CASE WHEN row_count = 0 AND usual_count > 0 THEN 'silent'
               WHEN 2 * row_count < usual_count THEN 'low'
               WHEN row_count > 2 * usual_count THEN 'high'
               WHEN usual_count IS NOT NULL THEN 'normal' END AS status
FROM compared
