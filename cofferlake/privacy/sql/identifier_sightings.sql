WITH seen(entity, record_key, customer_id, batch_id, ingest_date, column_name, raw_value) AS (
    SELECT 'customers', customer_id, customer_id, batch_id, ingest_date,
           unnest(['customer_reference', 'full_name', 'email', 'phone', 'national_identifier']),
           unnest([customer_reference, full_name, email, phone, national_identifier]) FROM customers
    UNION ALL SELECT 'customers', customer_id, customer_id, batch_id, ingest_date, 'address_line_1',
           unnest(addresses).address_line_1 FROM customers
    UNION ALL SELECT 'accounts', account_id, NULL, batch_id, ingest_date,
           unnest(['account_number', 'iban']), unnest([account_number, iban]) FROM accounts
    UNION ALL SELECT 'cards', card_id, NULL, batch_id, ingest_date, 'card_reference', card_reference FROM cards
    UNION ALL SELECT 'transactions', transaction_id, NULL, batch_id, ingest_date,
           'counterparty_reference', counterparty_reference FROM transactions
    UNION ALL SELECT 'payments', payment_id, NULL, batch_id, ingest_date,
           unnest(['counterparty_iban', 'counterparty_name']), unnest([counterparty_iban, counterparty_name])
           FROM payments
    UNION ALL SELECT 'login_sessions', login_session_id, customer_id, batch_id, ingest_date,
           unnest(['device_fingerprint', 'ip_address']), unnest([device_fingerprint, ip_address]) FROM login_sessions
)
SELECT seen.*, left(sha256(outer_pad || unhex(sha256(inner_pad || encode(raw_value)))), 32) AS token
FROM token_pads, seen
WHERE raw_value IS NOT NULL
