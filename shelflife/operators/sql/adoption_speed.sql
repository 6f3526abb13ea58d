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
monthly AS (
    SELECT product_name, launch_date, year(sale_date) AS peak_year, month(sale_date) AS peak_month,
           SUM(quantity) AS peak_sales_volume
    FROM valid WHERE launch_date <= DATE '2024-05-12'
    GROUP BY ALL
),
speed AS (
    SELECT product_name, launch_date, peak_year, peak_month, peak_sales_volume,
           ((peak_year - year(launch_date)) * 12 + peak_month - month(launch_date))::INT AS months_to_peak
    FROM (SELECT *, rank() OVER (PARTITION BY product_name ORDER BY peak_sales_volume DESC NULLS LAST) AS r
          FROM monthly)
    WHERE r = 1
)
SELECT * FROM speed
