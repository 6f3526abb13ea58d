WITH sold AS (
    SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
goods AS (
    SELECT DISTINCT product_id, price, category_name FROM products JOIN category USING (category_id)
    WHERE category_name NOT IN ('Subscription Service', 'Streaming Device')
),
claims AS (SELECT DISTINCT * FROM warranty)
SELECT category_name, year(sale_date) AS sale_year, median(claim_date - sale_date) AS median_days_to_claim, count(*) AS claims_used
FROM claims c JOIN sold s ON c.sale_id = s.sale_id AND c.claim_date >= s.sale_date JOIN goods USING (product_id)
WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12'
GROUP BY ALL
