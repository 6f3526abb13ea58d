WITH sold AS (
    SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
place AS (
    SELECT DISTINCT store_id, store_name, city, country,
           min(store_id) OVER (PARTITION BY store_name, city, country) AS canonical_store_id
    FROM stores
),
prices AS (SELECT DISTINCT product_id, price FROM products),
full_years AS (
    SELECT canonical_store_id, country, year(sale_date) AS sale_year, coalesce(sum(quantity * price), 0) AS revenue
    FROM sold JOIN place USING (store_id) JOIN prices USING (product_id)
    WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31'
    GROUP BY ALL HAVING count(DISTINCT month(sale_date)) = 12
),
compared AS (
    SELECT b.country, b.sale_year, count(*) AS stores_compared, sum(a.revenue) AS previous_revenue, sum(b.revenue) AS revenue
    FROM full_years a JOIN full_years b ON a.canonical_store_id = b.canonical_store_id AND a.sale_year + 1 = b.sale_year
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_revenue <> 0 THEN sign(((revenue - previous_revenue) * 100)) * sign((previous_revenue * 100)) * ((abs(((revenue - previous_revenue) * 100))::HUGEINT * 20000 + abs((previous_revenue * 100))::HUGEINT) // (2 * abs((previous_revenue * 100))::HUGEINT)) / 100 END AS growth_pct
FROM compared
