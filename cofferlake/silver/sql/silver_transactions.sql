SELECT transaction_id, account_id, transaction_type_code, transaction_status_code, booked_at, transaction_amount,
       transaction_currency_code, batch_id, is_customer_initiated, amount_eur, fx_rate, fx_rate_date,
       fx_is_carried, fx_is_missing, fx_is_provisional
FROM conformed_transactions
