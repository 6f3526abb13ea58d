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
valid AS (
    SELECT s.*, p.product_name, p.category_id, p.launch_date, p.price
    FROM win_sales s JOIN cur_products p ON s.product_id = p.product_id
    WHERE s.sale_date >= p.launch_date
),
slots AS (
    SELECT p.product_id, o.month_offset::INT AS month_offset,
           (date_trunc('month', p.launch_date) + to_months(o.month_offset))::DATE AS month_start
    FROM cur_products p CROSS JOIN (VALUES (0), (1), (2)) AS o(month_offset)
    WHERE p.launch_date IS NOT NULL
)
SELECT sl.product_id, sl.month_offset, sl.month_start,
       coalesce((SELECT SUM(v.quantity) FROM valid v
                 WHERE v.product_id = sl.product_id AND date_trunc('month', v.sale_date)::DATE = sl.month_start), 0)
           AS units
FROM slots sl
