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
    SELECT s.store_id, year(s.sale_date) AS sales_year, SUM(s.quantity) AS units
    FROM win_sales s JOIN cur_stores st ON s.store_id = st.store_id
    WHERE s.sale_date < DATE '2024-01-01'
    GROUP BY ALL
),
lagged AS (
    SELECT *, lag(units, 1) OVER w AS last1, lag(units, 2) OVER w AS last2
    FROM yearly WINDOW w AS (PARTITION BY store_id ORDER BY sales_year)
),
declining AS (
    SELECT st.store_id, st.store_name, st.city, st.country, l.sales_year,
           l.last2 AS units_two_years_ago, l.last1 AS units_last_year, l.units AS units_this_year
    FROM lagged l JOIN cur_stores st ON l.store_id = st.store_id
    WHERE l.units < l.last1 AND l.last1 < l.last2
),
share AS (
    SELECT (SELECT COUNT(DISTINCT store_id) FROM declining) AS unique_declining_stores,
           (SELECT COUNT(DISTINCT store_id) FROM stores) AS total_stores
)
SELECT unique_declining_stores, total_stores,
       (CASE WHEN (total_stores) IS NULL OR (total_stores) = 0 OR ((unique_declining_stores)::HUGEINT * 100) IS NULL THEN NULL ELSE sign((unique_declining_stores)::HUGEINT * 100) * sign(total_stores) * ((2 * abs(((unique_declining_stores)::HUGEINT * 100)::HUGEINT) * 10 + abs((total_stores)::HUGEINT)) // (2 * abs((total_stores)::HUGEINT))) / 10.0 END) AS pct_of_total_stores
FROM share
