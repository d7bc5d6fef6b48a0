-- The first load of the category dimension.
SELECT * FROM categories UNION ALL SELECT -1, NULL, 'UNKNOWN'
