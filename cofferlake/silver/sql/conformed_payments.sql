SELECT p.* REPLACE (token AS counterparty_name), e.* EXCLUDE (kind, id), s.is_posted, s.is_declined
FROM current_payments p JOIN euro_conversions e ON kind = 'payment' AND id = payment_id
LEFT JOIN current_codes s ON s.ref_table = 'payment_statuses' AND s.code = payment_status_code
LEFT JOIN value_tokens ON raw_value = p.counterparty_name
