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
revenue AS (
    SELECT c.category_name, p.product_name, SUM(s.quantity * p.price) AS revenue
    FROM win_sales s JOIN cur_products p ON s.product_id = p.product_id
    JOIN category c ON p.category_id = c.category_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY category_name ORDER BY revenue DESC) AS rank
    FROM revenue WHERE revenue IS NOT NULL
)
SELECT category_name, product_name, revenue, rank FROM ranked WHERE rank <= 3
