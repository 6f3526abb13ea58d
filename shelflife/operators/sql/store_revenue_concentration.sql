WITH sold AS (
    SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
place AS (
    SELECT DISTINCT store_id, store_name, city, country,
           min(store_id) OVER (PARTITION BY store_name, city, country) AS canonical_store_id
    FROM stores
),
prices AS (SELECT DISTINCT product_id, price FROM products),
takings AS (
    SELECT canonical_store_id, store_name, city, country, sum(quantity * price) AS revenue
    FROM sold JOIN place USING (store_id) JOIN prices USING (product_id)
    WHERE sale_date IS NULL OR sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12'
    GROUP BY ALL HAVING sum(quantity * price) IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER c AS stores_with_revenue, sum(revenue) OVER c AS country_revenue,
           row_number() OVER (PARTITION BY country ORDER BY revenue DESC, canonical_store_id) AS place
    FROM takings WINDOW c AS (PARTITION BY country)
)
SELECT country, stores_with_revenue, canonical_store_id, store_name, city, revenue AS top_store_revenue, country_revenue,
       CASE WHEN country_revenue <> 0 THEN sign((revenue * 100)) * sign((country_revenue * 100)) * ((abs((revenue * 100))::HUGEINT * 20000 + abs((country_revenue * 100))::HUGEINT) // (2 * abs((country_revenue * 100))::HUGEINT)) / 100 END AS top_store_share_pct
FROM ranked WHERE place = 1
