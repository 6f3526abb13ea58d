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
SELECT c.claim_id, c.claim_date, c.sale_id, c.repair_status, s.sale_date, s.store_id, st.country, s.product_id,
       p.product_name, cat.category_name, p.price, s.quantity, c.claim_date - s.sale_date AS days_to_claim,
       c.claim_date >= s.sale_date AS is_valid,
       CASE WHEN cat.category_name IS NOT NULL
            THEN cat.category_name NOT IN ('Subscription Service', 'Streaming Device') END AS is_physical
FROM cur_claims c LEFT JOIN cur_sales s ON c.sale_id = s.sale_id
LEFT JOIN cur_products p ON s.product_id = p.product_id
LEFT JOIN category cat ON p.category_id = cat.category_id
LEFT JOIN cur_stores st ON s.store_id = st.store_id
