SELECT * FROM core_log_rows
QUALIFY row_number() OVER (PARTITION BY entity, record_key ORDER BY updated_at DESC, batch_id) = 1 AND NOT is_deleted
