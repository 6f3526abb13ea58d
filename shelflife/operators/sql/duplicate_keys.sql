SELECT 'store_sales' AS table_name, sale_id AS key_value, COUNT(*) AS duplicate_count FROM store_sales
WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stores' AS table_name, store_id AS key_value, COUNT(*) AS duplicate_count FROM stores
WHERE store_id IS NOT NULL GROUP BY store_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, COUNT(*) AS duplicate_count FROM products
WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
