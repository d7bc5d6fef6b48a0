-- The category dimension after the later extract, and what that did to each member.
SELECT m.*, CASE WHEN c.category_sk IS NULL THEN 'inserted'
                 WHEN m.description != c.description THEN 'updated' ELSE 'unchanged' END AS action
FROM merged_categories m LEFT JOIN categories c ON c.category_id = m.category_id
UNION ALL SELECT -1, NULL, 'UNKNOWN', 'unchanged'
