WITH counted AS (
    SELECT store_id, sale_date, loaded_at FROM store_sales
    WHERE store_id IN (SELECT store_id FROM stores) AND loaded_at >= sale_date AND loaded_at < sale_date + INTERVAL 4 DAY
),
gaps AS (
    SELECT store_id, sale_date AS last_sale_date, lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS next_sale
    FROM (SELECT DISTINCT store_id, sale_date FROM counted)
)
SELECT store_id, last_sale_date, last_sale_date + INTERVAL 11 DAY AS alert_time
FROM gaps
WHERE (next_sale IS NULL OR next_sale - last_sale_date > 7) AND last_sale_date + INTERVAL 11 DAY <= (SELECT max(loaded_at) FROM counted)
