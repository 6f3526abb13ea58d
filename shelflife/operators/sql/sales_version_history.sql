WITH feed AS (
    SELECT DISTINCT * FROM store_sales
),
compared AS (
    SELECT *, list_filter([
        CASE WHEN sale_date IS DISTINCT FROM lag(sale_date) OVER w THEN 'sale_date' END,
        CASE WHEN store_id IS DISTINCT FROM lag(store_id) OVER w THEN 'store_id' END,
        CASE WHEN product_id IS DISTINCT FROM lag(product_id) OVER w THEN 'product_id' END,
        CASE WHEN quantity IS DISTINCT FROM lag(quantity) OVER w THEN 'quantity' END], lambda c: c IS NOT NULL) AS changes,
        row_number() OVER w AS place
    FROM feed WINDOW w AS (PARTITION BY sale_id ORDER BY loaded_at)
)
SELECT sale_id, row_number() OVER v AS version, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to,
       sale_date, store_id, product_id, quantity, CASE WHEN place = 1 THEN [] ELSE changes END AS changed_columns
FROM compared WHERE place = 1 OR len(changes) > 0
WINDOW v AS (PARTITION BY sale_id ORDER BY loaded_at)
