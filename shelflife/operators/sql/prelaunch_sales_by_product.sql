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
SELECT p.product_name, p.launch_date, COUNT(*) AS invalid_sales
FROM cur_sales s JOIN cur_products p ON s.product_id = p.product_id
WHERE s.sale_date >= DATE '2023-01-01' AND s.sale_date < DATE '2024-01-01' AND p.launch_date > s.sale_date
GROUP BY ALL
