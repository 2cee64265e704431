SELECT payment_id, account_id, payment_status_code, initiated_at, booked_at, payment_amount, payment_currency_code,
       counterparty_name, is_customer_initiated, amount_eur, fx_rate, fx_rate_date,
       fx_is_carried, fx_is_missing, fx_is_provisional
FROM conformed_payments
