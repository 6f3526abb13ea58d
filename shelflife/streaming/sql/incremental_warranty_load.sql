SELECT DISTINCT claim_id, claim_date, sale_id, repair_status, loaded_at
FROM warranty
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1
