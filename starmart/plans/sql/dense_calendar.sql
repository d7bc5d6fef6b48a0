-- Every day from the first to the last with an order or a payment.
SELECT strftime(date, '%Y%m%d')::INT AS date_sk, date, year(date)::INT AS year,
       quarter(date)::INT AS quarter, month(date)::INT AS month, day(date)::INT AS day,
       date IN (SELECT date FROM active_dates) AS observed
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM active_dates)
UNION ALL BY NAME SELECT -1 AS date_sk
