WITH on_time AS (
    SELECT * FROM store_sales
    WHERE sale_date IS NOT NULL AND loaded_at < (sale_date + INTERVAL 4 DAY)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
SELECT s.sale_date, st.country, SUM(s.quantity * p.price) AS revenue, SUM(s.quantity) AS units
FROM on_time s
JOIN (SELECT DISTINCT * FROM products) p ON s.product_id = p.product_id
JOIN (SELECT DISTINCT * FROM stores) st ON s.store_id = st.store_id
GROUP BY ALL
