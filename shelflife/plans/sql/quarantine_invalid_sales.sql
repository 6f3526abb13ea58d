WITH judged AS (
    SELECT s.*,
           CASE WHEN s.sale_date IS NULL OR s.store_id IS NULL OR s.product_id IS NULL OR s.quantity IS NULL
                    THEN 'missing_field'
                WHEN length(s.sale_id) > 50 OR length(s.store_id) > 50 OR length(s.product_id) > 50 THEN 'too_long'
                WHEN NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id) THEN 'unknown_store'
                WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id) THEN 'unknown_product'
                WHEN s.quantity <= 0 THEN 'bad_quantity'
                WHEN s.sale_date < DATE '2020-01-01' OR s.sale_date > DATE '2024-11-12' THEN 'impossible_date'
           END AS reason
    FROM store_sales s
)
SELECT * FROM judged WHERE reason IS NOT NULL
