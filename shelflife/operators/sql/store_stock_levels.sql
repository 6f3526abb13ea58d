WITH periods AS (
    SELECT DATE '2024-11-12' - CAST(14 * n + 13 AS INTEGER) AS begins FROM range(26) r(n)
),
places AS (
    SELECT DISTINCT store_id, min(store_id) OVER (PARTITION BY store_name, city, country) AS canonical_store_id FROM stores
),
sold AS (
    SELECT canonical_store_id, product_id, begins, sum(coalesce(quantity, 0)) AS units
    FROM (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
    JOIN places USING (store_id) JOIN periods ON sale_date BETWEEN begins AND begins + 13
    GROUP BY ALL
),
open_periods AS (
    SELECT product_id, begins FROM (SELECT DISTINCT product_id, launch_date FROM products) JOIN periods ON launch_date IS NULL OR begins >= launch_date
),
ranges AS (
    SELECT DISTINCT canonical_store_id, product_id FROM sold JOIN open_periods USING (product_id, begins)
),
series AS (
    SELECT canonical_store_id, product_id, coalesce(units, 0) AS units
    FROM ranges JOIN open_periods USING (product_id) LEFT JOIN sold USING (canonical_store_id, product_id, begins)
)
SELECT canonical_store_id, product_id, count(*) AS periods, sum(units) / count(*) AS mean_units,
       greatest(0, quantile_disc(units, 0.95)) AS stock_level
FROM series GROUP BY ALL
