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
counts AS (
    SELECT year(s.sale_date) AS sale_year, COUNT(*) FILTER (WHERE s.sale_date < p.launch_date) AS invalid_sales_count,
           COUNT(*) AS total_sales_count
    FROM win_sales s LEFT JOIN cur_products p ON s.product_id = p.product_id
    WHERE s.sale_date IS NOT NULL
    GROUP BY 1
)
SELECT sale_year, invalid_sales_count, total_sales_count,
       (CASE WHEN (total_sales_count) IS NULL OR (total_sales_count) = 0 OR ((invalid_sales_count)::HUGEINT * 100) IS NULL THEN NULL ELSE sign((invalid_sales_count)::HUGEINT * 100) * sign(total_sales_count) * ((2 * abs(((invalid_sales_count)::HUGEINT * 100)::HUGEINT) * 100 + abs((total_sales_count)::HUGEINT)) // (2 * abs((total_sales_count)::HUGEINT))) / 100.0 END) AS pct_invalid
FROM counts
