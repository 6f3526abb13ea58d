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
groups AS (
    SELECT year(sale_date) AS sale_year,
           CASE WHEN year(launch_date) = year(sale_date) THEN 'New Product in ' || year(sale_date)
                ELSE 'Legacy Product (<' || year(sale_date) || ')' END AS product_group,
           SUM(quantity * price) AS total_revenue
    FROM valid GROUP BY ALL
),
totals AS (SELECT *, SUM(total_revenue) OVER (PARTITION BY sale_year) AS year_total FROM groups)
SELECT sale_year, product_group, total_revenue, (CASE WHEN ((((year_total) * 100)::HUGEINT)) IS NULL OR ((((year_total) * 100)::HUGEINT)) = 0 OR (((((total_revenue) * 100)::HUGEINT))::HUGEINT * 100) IS NULL THEN NULL ELSE sign(((((total_revenue) * 100)::HUGEINT))::HUGEINT * 100) * sign((((year_total) * 100)::HUGEINT)) * ((2 * abs((((((total_revenue) * 100)::HUGEINT))::HUGEINT * 100)::HUGEINT) * 100 + abs(((((year_total) * 100)::HUGEINT))::HUGEINT)) // (2 * abs(((((year_total) * 100)::HUGEINT))::HUGEINT))) / 100.0 END) AS percentage_contribution
FROM totals
