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
flagged AS (
    SELECT product_id,
           coalesce(price * (SELECT COUNT(price) FROM cur_products) > (SELECT SUM(price) FROM cur_products), false)
               AS premium
    FROM cur_products
),
counts AS (
    SELECT st.country, COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE f.premium) AS premium_transactions
    FROM win_sales s JOIN flagged f ON s.product_id = f.product_id
    JOIN cur_stores st ON s.store_id = st.store_id
    GROUP BY ALL
)
SELECT country, total_transactions, premium_transactions,
       (CASE WHEN (total_transactions) IS NULL OR (total_transactions) = 0 OR ((premium_transactions)::HUGEINT * 100) IS NULL THEN NULL ELSE sign((premium_transactions)::HUGEINT * 100) * sign(total_transactions) * ((2 * abs(((premium_transactions)::HUGEINT * 100)::HUGEINT) * 100 + abs((total_transactions)::HUGEINT)) // (2 * abs((total_transactions)::HUGEINT))) / 100.0 END) AS premium_percentage
FROM counts
