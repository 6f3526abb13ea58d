WITH goods AS (SELECT DISTINCT product_id, category_id, launch_date FROM products WHERE category_id IS NOT NULL AND launch_date IS NOT NULL),
sold AS (
    SELECT category_id, launch_date, sale_date, coalesce(quantity, 0) AS quantity
    FROM (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1) JOIN goods USING (product_id)
),
months AS (SELECT CAST(d AS DATE) AS launch_month FROM generate_series(DATE '2020-04-01', DATE '2024-07-01', INTERVAL 1 MONTH) g(d)),
launches AS (SELECT category_id, date_trunc('month', launch_date)::DATE AS launch_month, count(*) AS launches FROM goods GROUP BY ALL),
moves AS (
    SELECT category_id, launch_month,
           coalesce(sum(quantity) FILTER (sale_date < launch_month), 0) AS units_before,
           coalesce(sum(quantity) FILTER (sale_date >= launch_month + INTERVAL 1 MONTH), 0) AS units_after
    FROM months JOIN sold ON launch_date < launch_month - INTERVAL 3 MONTH
         AND sale_date >= launch_month - INTERVAL 3 MONTH AND sale_date < launch_month + INTERVAL 4 MONTH
    GROUP BY ALL
),
control AS (
    SELECT launch_month, sum(units_before) AS control_before, sum(units_after) AS control_after
    FROM moves ANTI JOIN launches USING (category_id, launch_month) GROUP BY ALL
)
SELECT category_id, launch_month, launches, coalesce(units_before, 0) AS units_before, coalesce(units_after, 0) AS units_after,
       coalesce(control_before, 0) AS control_before, coalesce(control_after, 0) AS control_after,
       CASE WHEN units_before > 0 AND control_before > 0 AND control_after > 0
            THEN 100 * (units_after::DOUBLE / (units_before::DOUBLE * control_after::DOUBLE / control_before::DOUBLE) - 1) END AS effect_pct
FROM launches JOIN months USING (launch_month) LEFT JOIN moves USING (category_id, launch_month) LEFT JOIN control USING (launch_month)
