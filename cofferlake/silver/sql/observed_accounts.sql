SELECT * FROM accounts
QUALIFY row_number() OVER (PARTITION BY account_id, updated_at ORDER BY batch_id) = 1
