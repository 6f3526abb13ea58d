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
    SELECT cat.category_name, c.repair_status, COUNT(*) AS claim_count
    FROM cur_claims c JOIN win_sales s ON c.sale_id = s.sale_id
    JOIN cur_products p ON s.product_id = p.product_id
    JOIN category cat ON p.category_id = cat.category_id
    GROUP BY ALL
),
totals AS (SELECT *, SUM(claim_count) OVER (PARTITION BY category_name) AS total FROM counts)
SELECT category_name, repair_status, claim_count, (CASE WHEN (total) IS NULL OR (total) = 0 OR ((claim_count)::HUGEINT * 100) IS NULL THEN NULL ELSE sign((claim_count)::HUGEINT * 100) * sign(total) * ((2 * abs(((claim_count)::HUGEINT * 100)::HUGEINT) * 100 + abs((total)::HUGEINT)) // (2 * abs((total)::HUGEINT))) / 100.0 END) AS share_pct FROM totals
