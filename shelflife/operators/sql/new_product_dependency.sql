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
    FROM cur_sales s JOIN cur_products p ON s.product_id = p.product_id
    WHERE s.sale_date >= p.launch_date
),
groups AS (
    SELECT CASE WHEN year(launch_date) = 2023 THEN 'New Product in 2023' ELSE 'Legacy Product (<2023)' END
               AS product_group,
           SUM(quantity * price) AS total_revenue
    FROM valid WHERE sale_date >= DATE '2023-01-01' AND sale_date < DATE '2024-01-01'
    GROUP BY 1
)
SELECT product_group, total_revenue,
       (CASE WHEN (((((SELECT SUM(total_revenue) FROM groups)) * 100)::HUGEINT)) IS NULL OR (((((SELECT SUM(total_revenue) FROM groups)) * 100)::HUGEINT)) = 0 OR (((((total_revenue) * 100)::HUGEINT))::HUGEINT * 100) IS NULL THEN NULL ELSE sign(((((total_revenue) * 100)::HUGEINT))::HUGEINT * 100) * sign(((((SELECT SUM(total_revenue) FROM groups)) * 100)::HUGEINT)) * ((2 * abs((((((total_revenue) * 100)::HUGEINT))::HUGEINT * 100)::HUGEINT) * 100 + abs((((((SELECT SUM(total_revenue) FROM groups)) * 100)::HUGEINT))::HUGEINT)) // (2 * abs((((((SELECT SUM(total_revenue) FROM groups)) * 100)::HUGEINT))::HUGEINT))) / 100.0 END) AS percentage_contribution
FROM groups
