-- Every row of the nine core logs: its first null required column, and its content as text.
SELECT 'transactions' AS entity, 'transaction_id' AS key_column, transaction_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       CASE WHEN channel_code IS NULL THEN 'channel_code' WHEN value_date IS NULL THEN 'value_date' END AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM transactions
UNION ALL
SELECT 'payments' AS entity, 'payment_id' AS key_column, payment_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       CASE WHEN payment_scheme_code IS NULL THEN 'payment_scheme_code' END AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM payments
UNION ALL
SELECT 'accounts' AS entity, 'account_id' AS key_column, account_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       CASE WHEN overdraft_limit_amount IS NULL THEN 'overdraft_limit_amount' END AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM accounts
UNION ALL
SELECT 'account_holders' AS entity, 'account_holder_id' AS key_column, account_holder_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       NULL AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM account_holders
UNION ALL
SELECT 'cards' AS entity, 'card_id' AS key_column, card_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       CASE WHEN card_bin IS NULL THEN 'card_bin' END AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM cards
UNION ALL
SELECT 'customers' AS entity, 'customer_id' AS key_column, customer_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       CASE WHEN kyc_status_code IS NULL THEN 'kyc_status_code' END AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM customers
UNION ALL
SELECT 'gl_transactions' AS entity, 'gl_transaction_id' AS key_column, gl_transaction_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       CASE WHEN gl_transaction_reference IS NULL THEN 'gl_transaction_reference' END AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM gl_transactions
UNION ALL
SELECT 'loan_applications' AS entity, 'loan_application_id' AS key_column, loan_application_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       CASE WHEN application_reference IS NULL THEN 'application_reference' END AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM loan_applications
UNION ALL
SELECT 'login_sessions' AS entity, 'login_session_id' AS key_column, login_session_id AS record_key,
       created_at, updated_at, is_deleted, batch_id, ingest_date,
       CASE WHEN ip_address IS NULL THEN 'ip_address' END AS null_column,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id, ingest_date))))::VARCHAR AS state
FROM login_sessions
