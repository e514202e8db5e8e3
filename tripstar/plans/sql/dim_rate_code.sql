SELECT rate_code, row_number() OVER (ORDER BY rate_code COLLATE "C") AS rate_code_id
FROM (SELECT DISTINCT rate_code FROM silver WHERE rate_code IS NOT NULL)
