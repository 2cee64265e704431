SELECT t.*, e.* EXCLUDE (kind, id), s.is_posted
FROM current_transactions t JOIN euro_conversions e ON kind = 'transaction' AND id = transaction_id
LEFT JOIN current_codes s ON s.ref_table = 'transaction_statuses' AND s.code = transaction_status_code
