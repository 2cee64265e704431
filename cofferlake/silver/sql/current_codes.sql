SELECT * FROM ref_codes
QUALIFY row_number() OVER (PARTITION BY ref_table, code ORDER BY updated_at DESC, batch_id) = 1
