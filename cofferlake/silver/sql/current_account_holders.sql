SELECT * FROM account_holders
QUALIFY row_number() OVER (PARTITION BY account_holder_id ORDER BY updated_at DESC, batch_id) = 1 AND NOT is_deleted
