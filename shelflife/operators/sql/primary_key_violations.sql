SELECT 'category' AS table_name, category_id AS key_value, COUNT(*) AS row_count FROM category GROUP BY category_id
HAVING category_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'stores' AS table_name, store_id AS key_value, COUNT(*) AS row_count FROM stores GROUP BY store_id
HAVING store_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, COUNT(*) AS row_count FROM products GROUP BY product_id
HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'store_sales' AS table_name, sale_id AS key_value, COUNT(*) AS row_count FROM store_sales GROUP BY sale_id
HAVING sale_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'warranty' AS table_name, claim_id AS key_value, COUNT(*) AS row_count FROM warranty GROUP BY claim_id
HAVING claim_id IS NULL OR COUNT(*) > 1
