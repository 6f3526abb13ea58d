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
    SELECT st.country, month(s.sale_date) AS month, SUM(s.quantity) AS total_units
    FROM win_sales s JOIN cur_stores st ON s.store_id = st.store_id
    WHERE s.sale_date < DATE '2024-01-01'
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY country ORDER BY total_units DESC NULLS LAST) AS rank,
           SUM(total_units) OVER (PARTITION BY country) AS country_units
    FROM monthly
)
SELECT country, month, total_units, (CASE WHEN (country_units) IS NULL OR (country_units) = 0 OR ((total_units)::HUGEINT * 100) IS NULL THEN NULL ELSE sign((total_units)::HUGEINT * 100) * sign(country_units) * ((2 * abs(((total_units)::HUGEINT * 100)::HUGEINT) * 10 + abs((country_units)::HUGEINT)) // (2 * abs((country_units)::HUGEINT))) / 10.0 END) AS pct_of_country_total, rank
FROM ranked WHERE rank <= 3
