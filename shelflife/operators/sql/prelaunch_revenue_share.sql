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
sums AS (
    SELECT SUM(CASE WHEN p.launch_date > s.sale_date THEN s.quantity * p.price END) AS invalid_revenue,
           SUM(s.quantity * p.price) AS total_revenue
    FROM cur_sales s JOIN cur_products p ON s.product_id = p.product_id
    WHERE s.sale_date >= DATE '2023-01-01' AND s.sale_date < DATE '2024-01-01'
)
SELECT invalid_revenue, total_revenue, (CASE WHEN ((((total_revenue) * 100)::HUGEINT)) IS NULL OR ((((total_revenue) * 100)::HUGEINT)) = 0 OR (((((invalid_revenue) * 100)::HUGEINT))::HUGEINT * 100) IS NULL THEN NULL ELSE sign(((((invalid_revenue) * 100)::HUGEINT))::HUGEINT * 100) * sign((((total_revenue) * 100)::HUGEINT)) * ((2 * abs((((((invalid_revenue) * 100)::HUGEINT))::HUGEINT * 100)::HUGEINT) * 100 + abs(((((total_revenue) * 100)::HUGEINT))::HUGEINT)) // (2 * abs(((((total_revenue) * 100)::HUGEINT))::HUGEINT))) / 100.0 END) AS pct_of_revenue FROM sums
