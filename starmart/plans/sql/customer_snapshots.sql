-- The inherited versions at three year ends, and the current ones.
SELECT DISTINCT snapshot, customer_sk, customer_id, name, city, country, credit_limit
FROM stored_customer_dim
JOIN (SELECT snapshot, try_cast(snapshot AS DATE) AS day
      FROM (VALUES ('2021-12-31'), ('2022-12-31'), ('2023-12-31'), ('current')) AS s(snapshot))
  ON if(day IS NULL, is_current, valid_from <= day AND (valid_to IS NULL OR valid_to > day))
