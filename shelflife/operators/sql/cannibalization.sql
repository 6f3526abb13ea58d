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
launches AS (
    SELECT product_name, launch_date, category_id,
           year(launch_date) * 12 + month(launch_date) AS launch_month
    FROM cur_products WHERE launch_date IS NOT NULL AND category_id IS NOT NULL
),
legacy AS (
    SELECT n.product_name, n.launch_date, n.category_id, n.launch_month,
           year(s.sale_date) * 12 + month(s.sale_date) AS sale_month, s.quantity
    FROM launches n
    JOIN cur_products o ON o.category_id = n.category_id AND o.launch_date < n.launch_date
    JOIN win_sales s ON s.product_id = o.product_id AND s.sale_date >= o.launch_date
),
per_launch AS (
    SELECT n.product_name, n.launch_date, n.category_id,
           coalesce(SUM(CASE WHEN l.sale_month = n.launch_month - 1 THEN l.quantity END), 0) AS before,
           coalesce(SUM(CASE WHEN l.sale_month = n.launch_month + 1 THEN l.quantity END), 0) AS after
    FROM launches n LEFT JOIN legacy l
      ON l.product_name IS NOT DISTINCT FROM n.product_name AND l.launch_date = n.launch_date
     AND l.category_id = n.category_id
    GROUP BY ALL
),
merged AS (
    SELECT product_name AS new_product_name, launch_date, MAX(before) AS sales_before, MAX(after) AS sales_after
    FROM per_launch GROUP BY ALL
)
SELECT new_product_name, launch_date, sales_before, sales_after,
       CASE WHEN sales_before = 0 THEN 0 ELSE (CASE WHEN (sales_before) IS NULL OR (sales_before) = 0 OR ((sales_after - sales_before) * 100) IS NULL THEN NULL ELSE sign((sales_after - sales_before) * 100) * sign(sales_before) * ((2 * abs(((sales_after - sales_before) * 100)::HUGEINT) * 100 + abs((sales_before)::HUGEINT)) // (2 * abs((sales_before)::HUGEINT))) / 100.0 END) END
           AS cannibalization_percentage
FROM merged WHERE sales_before > 0 OR sales_after > 0
