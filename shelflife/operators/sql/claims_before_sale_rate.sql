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
counts AS (
    SELECT COUNT(*) FILTER (WHERE c.claim_date < s.sale_date) AS invalid_claims, COUNT(*) AS total_claims
    FROM cur_claims c LEFT JOIN cur_sales s ON c.sale_id = s.sale_id
)
SELECT invalid_claims, total_claims, (CASE WHEN (total_claims) IS NULL OR (total_claims) = 0 OR ((invalid_claims)::HUGEINT * 100) IS NULL THEN NULL ELSE sign((invalid_claims)::HUGEINT * 100) * sign(total_claims) * ((2 * abs(((invalid_claims)::HUGEINT * 100)::HUGEINT) * 100 + abs((total_claims)::HUGEINT)) // (2 * abs((total_claims)::HUGEINT))) / 100.0 END) AS pct_invalid FROM counts
