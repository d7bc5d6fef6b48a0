-- The highest inherited version that covers each order's date.
SELECT h.order_id, h.customer_id, h.order_date,
       coalesce(max(v.customer_sk) FILTER (
           v.valid_from <= h.order_date AND (v.valid_to IS NULL OR v.valid_to > h.order_date)
       ), -1) AS customer_sk
FROM headers h LEFT JOIN stored_customer_dim v ON v.customer_id = h.customer_id
GROUP BY ALL
