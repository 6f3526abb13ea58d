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
cur_stores AS (SELECT DISTINCT * FROM stores)
SELECT s.sale_id, s.sale_date, year(s.sale_date)::INT AS sale_year, month(s.sale_date)::INT AS sale_month,
       s.store_id, st.store_name, st.city, st.country, s.product_id, p.product_name, p.category_id,
       cat.category_name, p.launch_date, s.quantity, p.price, s.quantity * p.price AS revenue,
       s.sale_date >= p.launch_date AS is_valid
FROM cur_sales s LEFT JOIN cur_stores st ON s.store_id = st.store_id
LEFT JOIN cur_products p ON s.product_id = p.product_id
LEFT JOIN category cat ON p.category_id = cat.category_id
