WITH cur_sales AS (
    SELECT sale_id, sale_date, store_id, product_id, quantity, loaded_at
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
win_sales AS (
    SELECT * FROM cur_sales
    WHERE sale_date IS NULL OR sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12'
),
cur_claims AS (SELECT DISTINCT claim_id, claim_date, sale_id, repair_status FROM warranty),
cur_products AS (SELECT DISTINCT * FROM products),
cur_stores AS (SELECT DISTINCT * FROM stores)
SELECT 'store_sales' AS table_name, 'before_start' AS "check", COUNT(*) AS row_count FROM cur_sales
WHERE sale_date < DATE '2020-01-01'
UNION ALL SELECT 'store_sales', 'after_cutoff', COUNT(*) FROM cur_sales WHERE sale_date > DATE '2024-11-12'
UNION ALL SELECT 'store_sales', 'before_launch', COUNT(*) FROM cur_sales s JOIN cur_products p
  ON s.product_id = p.product_id WHERE s.sale_date < p.launch_date
UNION ALL SELECT 'warranty', 'before_start', COUNT(*) FROM cur_claims WHERE claim_date < DATE '2020-01-01'
UNION ALL SELECT 'warranty', 'after_cutoff', COUNT(*) FROM cur_claims WHERE claim_date > DATE '2024-11-12'
UNION ALL SELECT 'warranty', 'before_sale', COUNT(*) FROM cur_claims c JOIN cur_sales s
  ON c.sale_id = s.sale_id WHERE c.claim_date < s.sale_date
UNION ALL SELECT 'products', 'after_cutoff', COUNT(*) FROM cur_products WHERE launch_date > DATE '2024-11-12'
