WITH sold AS (
    SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
goods AS (
    SELECT DISTINCT product_id, price, category_name FROM products JOIN category USING (category_id)
    WHERE category_name NOT IN ('Subscription Service', 'Streaming Device')
),
lots AS (
    SELECT category_name, date_trunc('month', sale_date)::DATE AS sale_month, sale_id, sale_date, coalesce(price, 0) AS price
    FROM sold JOIN goods USING (product_id) WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-10-31'
),
months AS (
    SELECT category_name, sale_month, count(*) AS sales_count, datediff('month', sale_month, DATE '2024-10-01') AS reached
    FROM lots GROUP BY ALL
),
repairs AS (
    SELECT category_name, sale_month, datediff('month', sale_date, claim_date) AS age, price
    FROM lots JOIN (SELECT DISTINCT * FROM warranty) USING (sale_id)
    WHERE claim_date BETWEEN sale_date AND DATE '2024-10-31' AND repair_status NOT IN ('Warranty Void', 'Paid Repaired')
),
costs AS (SELECT category_name, age, sum(price) AS cost FROM repairs GROUP BY ALL),
rates AS (
    SELECT category_name, age, cost::DOUBLE / sum(sales_count) AS rate
    FROM costs JOIN months USING (category_name) WHERE reached >= age GROUP BY category_name, age, cost
)
SELECT category_name, sale_month, sales_count,
       coalesce((SELECT sum(price) FROM repairs r WHERE r.category_name = m.category_name AND r.sale_month = m.sale_month), 0) AS cost_to_date,
       sales_count * coalesce((SELECT sum(rate) FROM rates r WHERE r.category_name = m.category_name AND age > reached), 0) AS reserve
FROM months m
