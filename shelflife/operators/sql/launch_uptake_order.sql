WITH places AS (
    SELECT DISTINCT store_id, min(store_id) OVER (PARTITION BY store_name, city, country) AS canonical_store_id FROM stores
),
first_sales AS (
    SELECT product_id, canonical_store_id, launch_date, min(sale_date) AS day
    FROM (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
    JOIN (SELECT DISTINCT product_id, launch_date FROM products) USING (product_id) JOIN places USING (store_id)
    WHERE launch_date BETWEEN DATE '2020-01-01' AND DATE '2024-05-12' AND sale_date >= launch_date AND sale_date <= DATE '2024-11-12'
    GROUP BY ALL
),
placed AS (
    SELECT a.canonical_store_id, a.day - a.launch_date AS days, count(*) - 1 AS others, count(*) FILTER (b.day < a.day) AS ahead
    FROM first_sales a JOIN first_sales b USING (product_id) GROUP BY a.product_id, a.canonical_store_id, a.day, a.launch_date
)
SELECT canonical_store_id, count(*) AS launches, avg(days) AS mean_days, avg(ahead / others) AS mean_position
FROM placed WHERE others > 0 GROUP BY ALL
