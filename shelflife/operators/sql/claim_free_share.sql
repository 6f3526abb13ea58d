WITH sold AS (
    SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
goods AS (
    SELECT DISTINCT product_id, price, category_name FROM products JOIN category USING (category_id)
    WHERE category_name NOT IN ('Subscription Service', 'Streaming Device')
),
watched AS (
    SELECT s.sale_id, category_name, year(sale_date) AS sale_year, min(claim_date) IS NOT NULL AS claimed,
           coalesce(min(claim_date), DATE '2024-11-12') - sale_date AS days
    FROM sold s JOIN goods USING (product_id)
    LEFT JOIN warranty w ON w.sale_id = s.sale_id AND w.claim_date BETWEEN s.sale_date AND DATE '2024-11-12'
    WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12' GROUP BY s.sale_id, category_name, sale_date
),
per_day AS (SELECT category_name, sale_year, days, count(*) AS n, count(*) FILTER (claimed) AS c FROM watched GROUP BY ALL),
curve AS (SELECT *, sum(n) OVER (PARTITION BY category_name, sale_year ORDER BY days DESC) AS at_risk FROM per_day)
SELECT category_name, sale_year, horizon_days, (sum(n) FILTER (days >= horizon_days))::BIGINT AS sales_at_risk,
       coalesce(sum(c) FILTER (days <= horizon_days), 0)::BIGINT AS claimed_sales,
       coalesce(100 * product(1 - c / at_risk) FILTER (days <= horizon_days), 100) AS claim_free_pct
FROM curve CROSS JOIN (SELECT unnest([30, 90, 180, 365, 730, 1095]) AS horizon_days)
GROUP BY ALL HAVING sum(n) FILTER (days >= horizon_days) > 0
