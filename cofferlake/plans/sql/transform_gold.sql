WITH held(table_name, day) AS (
    SELECT 'dim_' || dimension, NULL::DATE FROM dimension_versions
    UNION ALL SELECT 'bridge_account_holder', NULL FROM bridge_account_holder
    UNION ALL SELECT 'screen_sanctions', NULL FROM screen_sanctions
    UNION ALL SELECT 'account_balance_daily', balance_date FROM account_balance_daily
    UNION ALL SELECT 'loan_balance_daily', balance_date FROM loan_balance_daily
    UNION ALL SELECT 'daily_fx_calendar', calendar_date FROM daily_fx_calendar
    UNION ALL SELECT 'fact_transactions', booked_at::DATE FROM current_transactions
    UNION ALL SELECT 'fact_payments', initiated_at::DATE FROM current_payments
    UNION ALL SELECT 'fact_ledger_entries', posting_date FROM ledger_entries
    UNION ALL SELECT 'fact_fraud_alerts', alerted_at::DATE FROM decoded_alerts
    UNION ALL SELECT 'fact_login_sessions', started_at::DATE FROM current_login_sessions
    UNION ALL SELECT 'fact_loan_applications', applied_at::DATE FROM current_loan_applications
    UNION ALL SELECT 'fact_loan_installments', unnest(installments).due_date FROM current_loan_applications
    UNION ALL SELECT 'fact_card_settlements', clearing_date FROM silver_card_settlements
), every_table(table_name) AS (
    SELECT unnest(['dim_customer', 'dim_account', 'dim_card', 'dim_merchant', 'dim_loan_product', 'dim_currency',
        'dim_detection_rule', 'bridge_account_holder', 'screen_sanctions', 'account_balance_daily',
        'loan_balance_daily', 'daily_fx_calendar', 'fact_transactions', 'fact_payments', 'fact_ledger_entries',
        'fact_fraud_alerts', 'fact_login_sessions', 'fact_loan_applications', 'fact_loan_installments',
        'fact_card_settlements'])
)
SELECT t.table_name, count(h.table_name) + if(t.table_name LIKE 'dim%', 2, 0) AS row_count, count(DISTINCT day) AS days
FROM every_table t LEFT JOIN held h ON h.table_name = t.table_name GROUP BY t.table_name
