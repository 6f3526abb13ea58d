WITH on_time AS (
    SELECT * FROM store_sales
    WHERE sale_date IS NOT NULL AND loaded_at < (sale_date + INTERVAL 4 DAY)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
SELECT store_id, date_trunc('week', sale_date)::DATE AS week_start, SUM(quantity) AS units, COUNT(*) AS sales_count
FROM on_time
GROUP BY ALL
