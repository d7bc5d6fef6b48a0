-- The versions of every customer, and the unknown member.
SELECT * FROM customer_versions
UNION ALL SELECT -1, NULL, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', NULL, true, DATE '1900-01-01', NULL
