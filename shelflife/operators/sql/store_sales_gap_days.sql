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
days AS (SELECT DISTINCT store_id, sale_date FROM win_sales WHERE sale_date IS NOT NULL),
gaps AS (
    SELECT store_id, sale_date, lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS prev
    FROM days
),
best AS (
    SELECT store_id, sale_date - prev AS gap, prev,
           row_number() OVER (PARTITION BY store_id ORDER BY sale_date - prev DESC, prev) AS r
    FROM gaps WHERE prev IS NOT NULL
)
SELECT d.store_id, d.sales_days, b.gap AS max_gap_days, b.prev AS gap_start
FROM (SELECT store_id, COUNT(*) AS sales_days FROM days GROUP BY store_id) d
LEFT JOIN best b ON d.store_id IS NOT DISTINCT FROM b.store_id AND b.r = 1
