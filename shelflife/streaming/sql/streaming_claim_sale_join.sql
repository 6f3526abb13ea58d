WITH sales AS (
    SELECT * FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
claims AS (SELECT DISTINCT claim_id, claim_date, sale_id FROM warranty)
SELECT c.claim_id, c.sale_id, s.store_id, s.product_id, c.claim_date, c.claim_date - s.sale_date AS days_to_claim
FROM claims c JOIN sales s ON c.sale_id = s.sale_id
WHERE c.claim_date >= s.sale_date AND c.claim_date <= s.sale_date + INTERVAL 730 DAY
