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
vclaims AS (
    SELECT c.claim_id, c.claim_date, c.repair_status, s.sale_id, s.sale_date, s.store_id, s.product_id, s.quantity,
           c.claim_date - s.sale_date AS days
    FROM cur_claims c JOIN win_sales s ON c.sale_id = s.sale_id
    WHERE c.claim_date >= s.sale_date
),
per_cat AS (
    SELECT cat.category_name, SUM(v.days) AS total_days, COUNT(*) AS claims_used
    FROM vclaims v JOIN cur_products p ON v.product_id = p.product_id
    JOIN category cat ON p.category_id = cat.category_id
    WHERE cat.category_name IS NOT NULL AND cat.category_name NOT IN ('Subscription Service', 'Streaming Device')
    GROUP BY 1
)
SELECT category_name, (CASE WHEN (claims_used) IS NULL OR (claims_used) = 0 OR (total_days) IS NULL THEN NULL ELSE sign(total_days) * sign(claims_used) * ((2 * abs((total_days)::HUGEINT) * 100 + abs((claims_used)::HUGEINT)) // (2 * abs((claims_used)::HUGEINT))) / 100.0 END) AS avg_days_to_failure, claims_used FROM per_cat
