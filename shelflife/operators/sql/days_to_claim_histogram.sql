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
cur_stores AS (SELECT DISTINCT * FROM stores),
vclaims AS (
    SELECT c.claim_id, c.claim_date, c.repair_status, s.sale_id, s.sale_date, s.store_id, s.product_id, s.quantity,
           c.claim_date - s.sale_date AS days
    FROM cur_claims c JOIN win_sales s ON c.sale_id = s.sale_id
    WHERE c.claim_date >= s.sale_date
)
SELECT cat.category_name,
       CASE WHEN v.days <= 30 THEN '0-30' WHEN v.days <= 90 THEN '31-90' WHEN v.days <= 180 THEN '91-180'
            WHEN v.days <= 365 THEN '181-365' WHEN v.days <= 730 THEN '366-730' ELSE '731+' END AS band,
       COUNT(*) AS claim_count
FROM vclaims v JOIN cur_products p ON v.product_id = p.product_id
JOIN category cat ON p.category_id = cat.category_id
GROUP BY ALL
