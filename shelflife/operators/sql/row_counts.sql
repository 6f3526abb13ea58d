SELECT (SELECT COUNT(*) FROM category) AS total_category, (SELECT COUNT(*) FROM stores) AS total_stores,
       (SELECT COUNT(*) FROM products) AS total_products, (SELECT COUNT(*) FROM store_sales) AS total_sales,
       (SELECT COUNT(*) FROM warranty) AS total_warranty
