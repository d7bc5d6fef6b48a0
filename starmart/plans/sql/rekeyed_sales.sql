-- The sales whose unknown product or category the later extracts resolve.
SELECT * FROM (
    SELECT order_id, line_number, s.product_id, line_total::DECIMAL(18, 2) AS line_total,
           coalesce(s.product_sk, -1) AS old_product_sk,
           coalesce(s.category_sk, -1) AS old_category_sk,
           coalesce(s.product_sk, p.product_sk, -1) AS product_sk,
           coalesce(s.category_sk, c.category_sk, -1) AS category_sk
    FROM sales s
    LEFT JOIN merged_products p ON p.product_id = s.product_id
    LEFT JOIN merged_categories c ON c.category_id = p.category_id
)
WHERE product_sk != old_product_sk OR category_sk != old_category_sk
