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
monthly AS (
    SELECT c.category_name, date_trunc('month', s.sale_date)::DATE AS month_start,
           SUM(s.quantity * p.price) AS revenue, SUM(s.quantity) AS units
    FROM win_sales s JOIN cur_products p ON s.product_id = p.product_id
    JOIN category c ON p.category_id = c.category_id
    WHERE s.sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.category_name, m.month_start, m.revenue, m.units,
       (CASE WHEN ((((prior.revenue) * 100)::HUGEINT)) IS NULL OR ((((prior.revenue) * 100)::HUGEINT)) = 0 OR (((((m.revenue - prior.revenue) * 100)::HUGEINT))::HUGEINT * 100) IS NULL THEN NULL ELSE sign(((((m.revenue - prior.revenue) * 100)::HUGEINT))::HUGEINT * 100) * sign((((prior.revenue) * 100)::HUGEINT)) * ((2 * abs((((((m.revenue - prior.revenue) * 100)::HUGEINT))::HUGEINT * 100)::HUGEINT) * 100 + abs(((((prior.revenue) * 100)::HUGEINT))::HUGEINT)) // (2 * abs(((((prior.revenue) * 100)::HUGEINT))::HUGEINT))) / 100.0 END) AS mom_change_pct
FROM monthly m LEFT JOIN monthly prior
  ON m.category_name IS NOT DISTINCT FROM prior.category_name
 AND prior.month_start = (m.month_start - INTERVAL 1 MONTH)::DATE
