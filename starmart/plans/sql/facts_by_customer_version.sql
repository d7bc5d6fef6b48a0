-- Both facts by year and by the version of their customer that was valid on their date.
SELECT table_name, coalesce(customer_sk, -1) AS customer_sk, year(date)::INT AS year, v.customer_id,
       coalesce(valid_from, DATE '1900-01-01') AS valid_from, valid_to,
       count(*) AS row_count, sum(amount) AS total
FROM fact_entries e
LEFT JOIN customer_versions v
  ON v.customer_id = e.customer_id AND valid_from <= date AND (date < valid_to OR valid_to IS NULL)
GROUP BY ALL
