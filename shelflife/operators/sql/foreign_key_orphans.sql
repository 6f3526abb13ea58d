SELECT 'products.category_id' AS relation, product_id AS child_key, category_id AS orphan_value FROM products x
WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category y WHERE y.category_id = x.category_id)
UNION ALL
SELECT 'store_sales.store_id' AS relation, sale_id AS child_key, store_id AS orphan_value FROM store_sales x
WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'store_sales.product_id' AS relation, sale_id AS child_key, product_id AS orphan_value FROM store_sales x
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'warranty.sale_id' AS relation, claim_id AS child_key, sale_id AS orphan_value FROM warranty x
WHERE sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_sales y WHERE y.sale_id = x.sale_id)
