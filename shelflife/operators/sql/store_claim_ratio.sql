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
units AS (SELECT store_id, SUM(quantity) AS units FROM win_sales GROUP BY 1),
claims AS (SELECT store_id, COUNT(*) AS claims FROM vclaims GROUP BY 1),
phys AS (
    SELECT st.store_name, st.city, st.country, SUM(u.units) AS total_units_sold,
           coalesce(SUM(c.claims), 0) AS total_claims
    FROM units u JOIN cur_stores st ON u.store_id = st.store_id
    LEFT JOIN claims c ON u.store_id = c.store_id
    GROUP BY ALL
)
SELECT store_name, country, total_units_sold, total_claims,
       (CASE WHEN (total_units_sold) IS NULL OR (total_units_sold) = 0 OR ((total_claims)::HUGEINT * 100) IS NULL THEN NULL ELSE sign((total_claims)::HUGEINT * 100) * sign(total_units_sold) * ((2 * abs(((total_claims)::HUGEINT * 100)::HUGEINT) * 100 + abs((total_units_sold)::HUGEINT)) // (2 * abs((total_units_sold)::HUGEINT))) / 100.0 END) AS warranty_claim_ratio
FROM phys
