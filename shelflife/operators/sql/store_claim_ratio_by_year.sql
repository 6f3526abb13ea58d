WITH sold AS (
    SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
place AS (
    SELECT DISTINCT store_id, store_name, city, country,
           min(store_id) OVER (PARTITION BY store_name, city, country) AS canonical_store_id
    FROM stores
),
claims AS (SELECT DISTINCT * FROM warranty),
counted AS (
    SELECT s.*, (SELECT count(*) FROM claims c WHERE c.sale_id = s.sale_id AND c.claim_date >= s.sale_date) AS n
    FROM sold s WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12'
),
totals AS (
    SELECT canonical_store_id, store_name, city, country, year(sale_date) AS sale_year,
           sum(quantity) AS total_units_sold, sum(n) AS total_claims
    FROM counted JOIN place USING (store_id) GROUP BY ALL
)
SELECT *, CASE WHEN total_units_sold <> 0 THEN sign(total_claims) * sign(total_units_sold) * ((abs(total_claims)::HUGEINT * 20000 + abs(total_units_sold)::HUGEINT) // (2 * abs(total_units_sold)::HUGEINT)) / 100 END AS warranty_claim_ratio
FROM totals
