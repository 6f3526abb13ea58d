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
sold AS (
    SELECT st.country, p.product_name, SUM(s.quantity) AS total_sold
    FROM win_sales s JOIN cur_stores st ON s.store_id = st.store_id
    JOIN cur_products p ON s.product_id = p.product_id
    WHERE st.country IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY country ORDER BY total_sold DESC NULLS LAST) AS rank_top,
              rank() OVER (PARTITION BY country ORDER BY total_sold ASC NULLS LAST) AS rank_bottom
    FROM sold
)
SELECT t.product_name, t.country AS top_country, t.rank_top, t.total_sold AS top_sold,
       b.country AS bottom_country, b.rank_bottom, b.total_sold AS bottom_sold
FROM ranked t JOIN ranked b ON t.product_name = b.product_name AND t.country <> b.country
WHERE t.rank_top <= 5 AND b.rank_bottom <= 10
