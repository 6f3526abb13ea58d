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
monthly AS (
    SELECT st.country, p.product_name, date_trunc('month', s.sale_date)::DATE AS peak_month_start,
           SUM(s.quantity) AS peak_units
    FROM win_sales s JOIN cur_products p ON s.product_id = p.product_id
    JOIN cur_stores st ON s.store_id = st.store_id
    WHERE s.sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, product_name, peak_month_start, peak_units
FROM (SELECT *, rank() OVER (PARTITION BY country, product_name ORDER BY peak_units DESC NULLS LAST) AS r
      FROM monthly)
WHERE r = 1
