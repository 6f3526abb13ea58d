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
SELECT a.store_id, MIN(b.store_id) AS canonical_store_id, a.store_id = MIN(b.store_id) AS is_canonical
FROM cur_stores a JOIN cur_stores b
  ON a.store_name IS NOT DISTINCT FROM b.store_name AND a.city IS NOT DISTINCT FROM b.city
 AND a.country IS NOT DISTINCT FROM b.country
GROUP BY a.store_id
