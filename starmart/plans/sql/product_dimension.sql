-- The first load of the product dimension.
SELECT * FROM products UNION ALL SELECT -1, NULL, 'UNKNOWN', 'UNKNOWN', NULL, NULL
