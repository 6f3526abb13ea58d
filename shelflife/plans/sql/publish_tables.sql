SELECT 'category' AS table_name, COUNT(*) AS row_count FROM category
UNION ALL SELECT 'stores', COUNT(*) FROM stores
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'store_sales', COUNT(*) FROM store_sales
UNION ALL SELECT 'warranty', COUNT(*) FROM warranty
