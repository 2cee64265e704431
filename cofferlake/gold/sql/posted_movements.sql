SELECT 'transaction' AS source_entity_code, transaction_id AS source_entity_id, account_id, transaction_type_code,
       booked_at, booked_at AS initiated_at, transaction_currency_code AS currency_code,
       transaction_amount AS stored_amount, transaction_amount AS signed_amount
FROM current_transactions
WHERE transaction_status_code IN (SELECT code FROM current_codes WHERE ref_table = 'transaction_statuses' AND is_posted)
UNION ALL
SELECT 'payment', payment_id, account_id, NULL, booked_at, initiated_at, payment_currency_code, payment_amount,
       if(t.direction = 'debit', -payment_amount, payment_amount)
FROM current_payments LEFT JOIN current_codes t ON t.ref_table = 'payment_types' AND t.code = payment_type_code
WHERE payment_status_code IN (SELECT code FROM current_codes WHERE ref_table = 'payment_statuses' AND is_posted)
