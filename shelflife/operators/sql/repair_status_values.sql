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
SELECT repair_status, lower(regexp_replace(repair_status, '^\s+|\s+$', '', 'g')) AS normalized_status,
       COUNT(*) AS claim_count,
       coalesce(repair_status IS NOT NULL AND repair_status NOT IN ('Warranty Void', 'Paid Repaired'), false)
           AS is_free
FROM cur_claims GROUP BY repair_status
