-- The days with an order or a payment.
SELECT strftime(date, '%Y%m%d')::INT AS date_sk, date, year(date)::INT AS year,
       quarter(date)::INT AS quarter, month(date)::INT AS month, day(date)::INT AS day
FROM active_dates
UNION ALL BY NAME SELECT -1 AS date_sk
