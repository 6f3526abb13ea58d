SELECT sale_id, sale_date, store_id, product_id, quantity, loaded_at
FROM store_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
