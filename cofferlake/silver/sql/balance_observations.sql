SELECT account_id, updated_at AS observed_at, current_balance_amount AS balance_amount, currency_code, batch_id
FROM observed_accounts WHERE NOT is_deleted
