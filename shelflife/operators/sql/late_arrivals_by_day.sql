SELECT loaded_at::DATE AS load_day, COUNT(*) AS rows_loaded,
       COUNT(*) FILTER (WHERE loaded_at::DATE - sale_date > 1) AS late_rows,
       MAX(loaded_at::DATE - sale_date) AS max_delay_days
FROM store_sales GROUP BY 1
