SELECT 'category' AS table_name, ch.name AS "check",
       CASE ch.name WHEN 'repeated_key' THEN COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM category y WHERE y.category_id = x.category_id) > 1)
                    WHEN 'missing_value' THEN COUNT(*) FILTER (WHERE x.category_name IS NULL)
                    WHEN 'orphan' THEN COUNT(*) FILTER (WHERE false)
                    WHEN 'too_long' THEN COUNT(*) FILTER (WHERE coalesce(length(category_id) > 50, false) OR coalesce(length(category_name) > 100, false))
                    ELSE COUNT(*) FILTER (WHERE false) END AS violations
FROM category x CROSS JOIN (VALUES ('repeated_key'), ('missing_value'), ('orphan'), ('too_long'), ('date_order')) ch(name)
GROUP BY ch.name
UNION ALL
SELECT 'stores' AS table_name, ch.name AS "check",
       CASE ch.name WHEN 'repeated_key' THEN COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM stores y WHERE y.store_id = x.store_id) > 1)
                    WHEN 'missing_value' THEN COUNT(*) FILTER (WHERE x.store_name IS NULL OR x.city IS NULL OR x.country IS NULL)
                    WHEN 'orphan' THEN COUNT(*) FILTER (WHERE false)
                    WHEN 'too_long' THEN COUNT(*) FILTER (WHERE coalesce(length(store_id) > 50, false) OR coalesce(length(store_name) > 100, false) OR coalesce(length(city) > 100, false) OR coalesce(length(country) > 100, false))
                    ELSE COUNT(*) FILTER (WHERE false) END AS violations
FROM stores x CROSS JOIN (VALUES ('repeated_key'), ('missing_value'), ('orphan'), ('too_long'), ('date_order')) ch(name)
GROUP BY ch.name
UNION ALL
SELECT 'products' AS table_name, ch.name AS "check",
       CASE ch.name WHEN 'repeated_key' THEN COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM products y WHERE y.product_id = x.product_id) > 1)
                    WHEN 'missing_value' THEN COUNT(*) FILTER (WHERE x.product_name IS NULL OR x.category_id IS NULL OR x.launch_date IS NULL OR x.price IS NULL)
                    WHEN 'orphan' THEN COUNT(*) FILTER (WHERE (x.category_id IS NOT NULL AND x.category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)))
                    WHEN 'too_long' THEN COUNT(*) FILTER (WHERE coalesce(length(product_id) > 50, false) OR coalesce(length(product_name) > 255, false) OR coalesce(length(category_id) > 50, false))
                    ELSE COUNT(*) FILTER (WHERE false) END AS violations
FROM products x CROSS JOIN (VALUES ('repeated_key'), ('missing_value'), ('orphan'), ('too_long'), ('date_order')) ch(name)
GROUP BY ch.name
UNION ALL
SELECT 'store_sales' AS table_name, ch.name AS "check",
       CASE ch.name WHEN 'repeated_key' THEN COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM store_sales y WHERE y.sale_id = x.sale_id) > 1)
                    WHEN 'missing_value' THEN COUNT(*) FILTER (WHERE x.sale_date IS NULL OR x.store_id IS NULL OR x.product_id IS NULL OR x.quantity IS NULL OR x.loaded_at IS NULL)
                    WHEN 'orphan' THEN COUNT(*) FILTER (WHERE ((x.store_id IS NOT NULL AND x.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)) OR (x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))))
                    WHEN 'too_long' THEN COUNT(*) FILTER (WHERE coalesce(length(sale_id) > 50, false) OR coalesce(length(store_id) > 50, false) OR coalesce(length(product_id) > 50, false))
                    ELSE COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id AND x.sale_date < p.launch_date)) END AS violations
FROM store_sales x CROSS JOIN (VALUES ('repeated_key'), ('missing_value'), ('orphan'), ('too_long'), ('date_order')) ch(name)
GROUP BY ch.name
UNION ALL
SELECT 'warranty' AS table_name, ch.name AS "check",
       CASE ch.name WHEN 'repeated_key' THEN COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM warranty y WHERE y.claim_id = x.claim_id) > 1)
                    WHEN 'missing_value' THEN COUNT(*) FILTER (WHERE x.claim_date IS NULL OR x.sale_id IS NULL OR x.repair_status IS NULL OR x.loaded_at IS NULL)
                    WHEN 'orphan' THEN COUNT(*) FILTER (WHERE (x.sale_id IS NOT NULL AND x.sale_id NOT IN (SELECT sale_id FROM store_sales WHERE sale_id IS NOT NULL)))
                    WHEN 'too_long' THEN COUNT(*) FILTER (WHERE coalesce(length(claim_id) > 50, false) OR coalesce(length(sale_id) > 50, false) OR coalesce(length(repair_status) > 100, false))
                    ELSE COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM store_sales s WHERE s.sale_id = x.sale_id AND x.claim_date < s.sale_date)) END AS violations
FROM warranty x CROSS JOIN (VALUES ('repeated_key'), ('missing_value'), ('orphan'), ('too_long'), ('date_order')) ch(name)
GROUP BY ch.name
