-- The product dimension after the later extract, and what that did to each member.
SELECT m.*, CASE WHEN p.product_sk IS NULL THEN 'inserted'
                 WHEN m IS DISTINCT FROM p THEN 'updated' ELSE 'unchanged' END AS action
FROM merged_products m LEFT JOIN products p ON p.product_id = m.product_id
UNION ALL SELECT -1, NULL, 'UNKNOWN', 'UNKNOWN', NULL, NULL, 'unchanged'
