SELECT transaction_id, account_id, transaction_status_code, channel_code, booked_at, transaction_amount,
       transaction_currency_code, updated_at, batch_id
FROM current_transactions
