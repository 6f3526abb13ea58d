SELECT 'category' AS table_name, 'category_id' AS column_name, COUNT(*) AS row_count FROM category WHERE length(category_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'category' AS table_name, 'category_name' AS column_name, COUNT(*) AS row_count FROM category WHERE length(category_name) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'stores' AS table_name, 'store_id' AS column_name, COUNT(*) AS row_count FROM stores WHERE length(store_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'stores' AS table_name, 'store_name' AS column_name, COUNT(*) AS row_count FROM stores WHERE length(store_name) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'stores' AS table_name, 'city' AS column_name, COUNT(*) AS row_count FROM stores WHERE length(city) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'stores' AS table_name, 'country' AS column_name, COUNT(*) AS row_count FROM stores WHERE length(country) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, COUNT(*) AS row_count FROM products WHERE length(product_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, COUNT(*) AS row_count FROM products WHERE length(product_name) > 255 HAVING COUNT(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'category_id' AS column_name, COUNT(*) AS row_count FROM products WHERE length(category_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'store_sales' AS table_name, 'sale_id' AS column_name, COUNT(*) AS row_count FROM store_sales WHERE length(sale_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'store_sales' AS table_name, 'store_id' AS column_name, COUNT(*) AS row_count FROM store_sales WHERE length(store_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'store_sales' AS table_name, 'product_id' AS column_name, COUNT(*) AS row_count FROM store_sales WHERE length(product_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'warranty' AS table_name, 'claim_id' AS column_name, COUNT(*) AS row_count FROM warranty WHERE length(claim_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'warranty' AS table_name, 'sale_id' AS column_name, COUNT(*) AS row_count FROM warranty WHERE length(sale_id) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'warranty' AS table_name, 'repair_status' AS column_name, COUNT(*) AS row_count FROM warranty WHERE length(repair_status) > 100 HAVING COUNT(*) > 0
