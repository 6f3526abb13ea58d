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
yearly AS (
    SELECT c.category_name, year(s.sale_date) AS sale_year, SUM(s.quantity * p.price) AS revenue
    FROM win_sales s JOIN cur_products p ON s.product_id = p.product_id
    JOIN category c ON p.category_id = c.category_id 
    WHERE s.sale_date IS NOT NULL
    GROUP BY ALL
),
cents AS (
    SELECT *, CASE WHEN sale_year = 2024 THEN (CASE WHEN (31700) IS NULL OR (31700) = 0 OR ((((revenue) * 100)::HUGEINT) * 366) IS NULL THEN NULL ELSE sign((((revenue) * 100)::HUGEINT) * 366) * sign(31700) * ((2 * abs(((((revenue) * 100)::HUGEINT) * 366)::HUGEINT) * 1 + abs((31700)::HUGEINT)) // (2 * abs((31700)::HUGEINT))) / 1.0 END) * 100 ELSE (((revenue) * 100)::HUGEINT) END AS c FROM yearly
),
growth AS (
    SELECT *, (CASE WHEN (prev_c) IS NULL OR (prev_c) = 0 OR ((c - prev_c) * 100) IS NULL THEN NULL ELSE sign((c - prev_c) * 100) * sign(prev_c) * ((2 * abs(((c - prev_c) * 100)::HUGEINT) * 100 + abs((prev_c)::HUGEINT)) // (2 * abs((prev_c)::HUGEINT))) / 100.0 END) AS g FROM (
        SELECT *, lag(c) OVER (PARTITION BY category_name ORDER BY sale_year) AS prev_c FROM cents)
),
mean AS (
    SELECT category_name, SUM((g * 100)::HUGEINT) AS sum_h, COUNT(*) AS n
    FROM growth WHERE g IS NOT NULL GROUP BY ALL
)
SELECT category_name, (CASE WHEN (n * 100) IS NULL OR (n * 100) = 0 OR (sum_h) IS NULL THEN NULL ELSE sign(sum_h) * sign(n * 100) * ((2 * abs((sum_h)::HUGEINT) * 100 + abs((n * 100)::HUGEINT)) // (2 * abs((n * 100)::HUGEINT))) / 100.0 END) AS avg_yearly_growth_pct,
       rank() OVER (ORDER BY sum_h::DOUBLE / n DESC) AS growth_rank
FROM mean
