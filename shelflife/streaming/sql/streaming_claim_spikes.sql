WITH claims AS (
    SELECT DISTINCT claim_id, claim_date, sale_id FROM warranty
    WHERE claim_date IS NOT NULL AND loaded_at < (claim_date + INTERVAL 4 DAY)
),
sales AS (
    SELECT sale_id, sale_date, product_id FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
SELECT s.product_id, date_trunc('week', c.claim_date)::DATE AS week_start, COUNT(*) AS claim_count
FROM claims c JOIN sales s ON c.sale_id = s.sale_id
WHERE c.claim_date >= s.sale_date
GROUP BY ALL
HAVING COUNT(*) >= 5
