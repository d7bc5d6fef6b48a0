-- The first load of the customer dimension.
SELECT *, true AS is_current, DATE '1900-01-01' AS valid_from, NULL::DATE AS valid_to
FROM (SELECT * FROM customers UNION ALL SELECT -1, NULL, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', NULL)
