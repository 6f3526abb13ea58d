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
shares AS (
    SELECT st.country, c.category_name, SUM(s.quantity * p.price) AS revenue
    FROM win_sales s JOIN cur_products p ON s.product_id = p.product_id
    JOIN category c ON p.category_id = c.category_id
    JOIN cur_stores st ON s.store_id = st.store_id
    WHERE s.sale_date IS NOT NULL
    GROUP BY ALL
),
totals AS (SELECT *, SUM(revenue) OVER (PARTITION BY country) AS country_revenue FROM shares)
SELECT country, category_name, revenue, (CASE WHEN ((((country_revenue) * 100)::HUGEINT)) IS NULL OR ((((country_revenue) * 100)::HUGEINT)) = 0 OR (((((revenue) * 100)::HUGEINT))::HUGEINT * 100) IS NULL THEN NULL ELSE sign(((((revenue) * 100)::HUGEINT))::HUGEINT * 100) * sign((((country_revenue) * 100)::HUGEINT)) * ((2 * abs((((((revenue) * 100)::HUGEINT))::HUGEINT * 100)::HUGEINT) * 100 + abs(((((country_revenue) * 100)::HUGEINT))::HUGEINT)) // (2 * abs(((((country_revenue) * 100)::HUGEINT))::HUGEINT))) / 100.0 END) AS share_pct FROM totals
