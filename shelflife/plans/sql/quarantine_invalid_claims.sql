WITH sales AS (
    SELECT sale_id, sale_date FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
judged AS (
    SELECT c.*,
           CASE WHEN c.claim_date IS NULL OR c.sale_id IS NULL THEN 'missing_field'
                WHEN length(c.claim_id) > 50 OR length(c.sale_id) > 50 THEN 'too_long'
                WHEN s.sale_id IS NULL THEN 'unknown_sale'
                WHEN c.claim_date < s.sale_date THEN 'claim_before_sale'
           END AS reason
    FROM warranty c LEFT JOIN sales s ON c.sale_id = s.sale_id
)
SELECT * FROM judged WHERE reason IS NOT NULL
