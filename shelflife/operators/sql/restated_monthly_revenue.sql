WITH versions AS (SELECT DISTINCT * FROM store_sales),
months AS (SELECT unnest(range(DATE '2020-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS sale_month),
prices AS (SELECT DISTINCT product_id, price FROM products),
at_close AS (
    SELECT sale_month, sale_id, sale_date, product_id, quantity
    FROM months JOIN versions ON loaded_at < sale_month + INTERVAL 1 MONTH + INTERVAL 3 DAY
    QUALIFY row_number() OVER (PARTITION BY sale_month, sale_id ORDER BY loaded_at DESC) = 1
),
sold AS (
    SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
reported AS (
    SELECT sale_month, sale_id, coalesce(quantity * price, 0) AS was FROM at_close LEFT JOIN prices USING (product_id)
    WHERE date_trunc('month', sale_date) = sale_month AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12'
),
present AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, sale_id, coalesce(quantity * price, 0) AS is_now
    FROM sold LEFT JOIN prices USING (product_id) WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12'
),
totals AS (
    SELECT sale_month, coalesce(sum(was), 0) AS reported_revenue,
           coalesce(sum(is_now) FILTER (was IS NULL), 0) AS late_revenue,
           coalesce(sum(coalesce(is_now, 0) - was), 0) AS correction_revenue, coalesce(sum(is_now), 0) AS current_revenue
    FROM reported FULL JOIN present USING (sale_month, sale_id) GROUP BY ALL
)
SELECT *, CASE WHEN reported_revenue <> 0
               THEN sign(((current_revenue - reported_revenue) * 100)) * sign((reported_revenue * 100)) * ((abs(((current_revenue - reported_revenue) * 100))::HUGEINT * 20000 + abs((reported_revenue * 100))::HUGEINT) // (2 * abs((reported_revenue * 100))::HUGEINT)) / 100 END AS change_pct
FROM totals
