WITH sold AS (SELECT DISTINCT sale_id FROM store_sales), claims AS (SELECT DISTINCT claim_id, sale_id FROM warranty)
SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(*) FILTER (sale_id IN (SELECT sale_id FROM claims WHERE sale_id IS NOT NULL)) AS matched_rows FROM sold
UNION ALL
SELECT 'fact_claims', count(*), count(*) FILTER (sale_id IN (SELECT sale_id FROM sold)) FROM claims
