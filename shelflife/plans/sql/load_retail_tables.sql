WITH cat_kept AS (SELECT DISTINCT * FROM category),
cat_loaded AS (SELECT * FROM cat_kept WHERE coalesce(length(category_id) > 50 OR length(category_name) > 100, false) = false),
st_kept AS (SELECT DISTINCT * FROM stores),
st_loaded AS (
    SELECT * FROM st_kept
    WHERE coalesce(length(store_id) > 50, false) = false AND coalesce(length(store_name) > 100, false) = false
      AND coalesce(length(city) > 100, false) = false AND coalesce(length(country) > 100, false) = false
),
pr_kept AS (SELECT DISTINCT * FROM products),
pr_loaded AS (
    SELECT * FROM pr_kept p
    WHERE (p.category_id IS NULL OR p.category_id IN (SELECT category_id FROM cat_loaded))
      AND coalesce(length(p.product_id) > 50, false) = false AND coalesce(length(p.product_name) > 255, false) = false
      AND coalesce(length(p.category_id) > 50, false) = false
),
sa_kept AS (
    SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
sa_loaded AS (
    SELECT * FROM sa_kept s
    WHERE (s.store_id IS NULL OR s.store_id IN (SELECT store_id FROM st_loaded))
      AND (s.product_id IS NULL OR s.product_id IN (SELECT product_id FROM pr_loaded))
      AND coalesce(length(s.sale_id) > 50, false) = false AND coalesce(length(s.store_id) > 50, false) = false
      AND coalesce(length(s.product_id) > 50, false) = false
),
wa_kept AS (
    SELECT * FROM warranty QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1
),
wa_loaded AS (
    SELECT * FROM wa_kept w
    WHERE (w.sale_id IS NULL OR w.sale_id IN (SELECT sale_id FROM sa_loaded))
      AND coalesce(length(w.claim_id) > 50, false) = false AND coalesce(length(w.sale_id) > 50, false) = false
      AND coalesce(length(w.repair_status) > 100, false) = false
),
counts(table_name, rows_read, kept, loaded) AS (
    SELECT 'category', (SELECT COUNT(*) FROM category), (SELECT COUNT(*) FROM cat_kept), (SELECT COUNT(*) FROM cat_loaded)
    UNION ALL SELECT 'stores', (SELECT COUNT(*) FROM stores), (SELECT COUNT(*) FROM st_kept), (SELECT COUNT(*) FROM st_loaded)
    UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM pr_kept), (SELECT COUNT(*) FROM pr_loaded)
    UNION ALL SELECT 'store_sales', (SELECT COUNT(*) FROM store_sales), (SELECT COUNT(*) FROM sa_kept), (SELECT COUNT(*) FROM sa_loaded)
    UNION ALL SELECT 'warranty', (SELECT COUNT(*) FROM warranty), (SELECT COUNT(*) FROM wa_kept), (SELECT COUNT(*) FROM wa_loaded)
)
SELECT table_name, rows_read, rows_read - kept AS rows_superseded, kept - loaded AS rows_quarantined, loaded AS rows_loaded
FROM counts
