WITH places AS (
    SELECT DISTINCT store_id, min(store_id) OVER (PARTITION BY store_name, city, country) AS canonical_store_id FROM stores
),
monthly AS (
    SELECT canonical_store_id, date_trunc('month', sale_date)::DATE AS month, sum(quantity) AS units
    FROM (SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1) JOIN places USING (store_id)
    WHERE sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-10-31' GROUP BY ALL
),
series AS (
    SELECT s.canonical_store_id, CAST(g.d AS DATE) AS month, coalesce(units, 0)::DOUBLE AS units
    FROM (SELECT DISTINCT canonical_store_id FROM monthly) s CROSS JOIN generate_series(DATE '2020-01-01', DATE '2024-10-01', INTERVAL 1 MONTH) g(d)
    LEFT JOIN monthly m ON m.canonical_store_id = s.canonical_store_id AND m.month = g.d
),
splits AS (
    SELECT a.canonical_store_id, cut.month AS shift_month,
           avg(a.units) FILTER (a.month < cut.month) AS mean_before, avg(a.units) FILTER (a.month >= cut.month) AS mean_after,
           count(*) FILTER (a.month < cut.month) * var_pop(a.units) FILTER (a.month < cut.month)
           + count(*) FILTER (a.month >= cut.month) * var_pop(a.units) FILTER (a.month >= cut.month) AS error,
           count(*) * var_pop(a.units) AS undivided
    FROM series a JOIN series cut USING (canonical_store_id)
    WHERE cut.month BETWEEN DATE '2020-07-01' AND DATE '2024-05-01' GROUP BY ALL
)
SELECT canonical_store_id, shift_month, mean_before, mean_after, 1 - error / undivided AS explained_share
FROM splits WHERE undivided > 0
QUALIFY row_number() OVER (PARTITION BY canonical_store_id ORDER BY round(error / undivided, 12), shift_month) = 1
