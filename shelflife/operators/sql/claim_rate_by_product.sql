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
sold AS (SELECT product_id, COUNT(*) AS sales_count, SUM(quantity) AS units FROM win_sales GROUP BY 1),
claimed AS (SELECT product_id, COUNT(*) AS claims FROM vclaims GROUP BY 1),
joined AS (
    SELECT s.product_id, p.product_name, s.sales_count, s.units, coalesce(c.claims, 0) AS valid_claims
    FROM sold s JOIN cur_products p ON s.product_id = p.product_id LEFT JOIN claimed c ON s.product_id = c.product_id
)
SELECT *, (CASE WHEN (units) IS NULL OR (units) = 0 OR ((valid_claims)::HUGEINT * 100) IS NULL THEN NULL ELSE sign((valid_claims)::HUGEINT * 100) * sign(units) * ((2 * abs(((valid_claims)::HUGEINT * 100)::HUGEINT) * 100 + abs((units)::HUGEINT)) // (2 * abs((units)::HUGEINT))) / 100.0 END) AS claims_per_100_units FROM joined
