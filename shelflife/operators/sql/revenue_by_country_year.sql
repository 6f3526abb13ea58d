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
SELECT st.country, year(s.sale_date) AS sale_year, SUM(s.quantity * p.price) AS revenue,
       SUM(s.quantity) AS units, COUNT(*) AS sales_count
FROM win_sales s JOIN cur_stores st ON s.store_id = st.store_id
JOIN cur_products p ON s.product_id = p.product_id
WHERE s.sale_date IS NOT NULL
GROUP BY ALL
