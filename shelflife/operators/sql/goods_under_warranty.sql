WITH sold AS (
    SELECT sale_id, sale_date, quantity, category_name
    FROM (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
    JOIN (SELECT DISTINCT product_id, category_id FROM products) USING (product_id) JOIN category USING (category_id)
    WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12' AND category_name NOT IN ('Subscription Service', 'Streaming Device')
),
calendar AS (
    SELECT category_name, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT category_name FROM sold), generate_series(DATE '2020-01-01', DATE '2024-11-12', INTERVAL 1 DAY) g(d)
),
covered AS (
    SELECT c.category_name, day, count(sale_id) AS sales_under_warranty, coalesce(sum(quantity), 0) AS units_under_warranty
    FROM calendar c LEFT JOIN sold s ON s.category_name = c.category_name AND day BETWEEN sale_date AND sale_date + 730
    GROUP BY ALL
),
claims AS (
    SELECT category_name, claim_date AS day, count(*) AS claims_filed
    FROM (SELECT DISTINCT claim_id, claim_date, sale_id FROM warranty) JOIN sold USING (sale_id)
    WHERE claim_date - sale_date BETWEEN 0 AND 730 GROUP BY ALL
)
SELECT category_name, day, sales_under_warranty, units_under_warranty, coalesce(claims_filed, 0) AS claims_filed
FROM covered LEFT JOIN claims USING (category_name, day)
