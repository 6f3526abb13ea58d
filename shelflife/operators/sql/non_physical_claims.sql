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
SELECT cat.category_name, COUNT(*) AS claim_count
FROM cur_claims c JOIN cur_sales s ON c.sale_id = s.sale_id
JOIN cur_products p ON s.product_id = p.product_id
JOIN category cat ON p.category_id = cat.category_id
WHERE cat.category_name IN ('Subscription Service', 'Streaming Device')
GROUP BY 1
