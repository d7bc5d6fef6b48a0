-- How much of each owed order its customer's receipts have paid, and when.
WITH progress AS (
    SELECT order_id, sum(allocated) AS paid, count(*) AS receipt_count,
           min(payment_date) AS first_paid_on, max(payment_date) AS last_paid_on
    FROM allocations GROUP BY order_id
)
SELECT order_id, customer_id, order_date, size AS revenue, coalesce(paid, 0) AS paid,
       coalesce(receipt_count, 0) AS receipt_count, first_paid_on,
       if(paid = size, last_paid_on, NULL) AS settled_on,
       if(paid = size, greatest(last_paid_on - order_date, 0), NULL)::INT AS days_to_settle,
       year(order_date)::INT AS year
FROM owed LEFT JOIN progress USING (order_id)
WHERE size > 0
