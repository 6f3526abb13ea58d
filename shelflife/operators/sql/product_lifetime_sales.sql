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
valid AS (
    SELECT s.*, p.product_name, p.category_id, p.launch_date, p.price
    FROM win_sales s JOIN cur_products p ON s.product_id = p.product_id
    WHERE s.sale_date >= p.launch_date
),
agg AS (
    SELECT product_id, COUNT(*) AS valid_sales, SUM(quantity) AS valid_units,
           MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date
    FROM valid GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.launch_date, coalesce(a.valid_sales, 0) AS valid_sales, a.valid_units,
       a.valid_units * p.price AS revenue, a.first_sale_date, a.last_sale_date
FROM cur_products p LEFT JOIN agg a ON p.product_id = a.product_id
