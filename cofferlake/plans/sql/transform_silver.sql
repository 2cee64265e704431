SELECT *, 0::BIGINT AS repeated_keys FROM (
    SELECT 'customer_history' AS table_name, count(*) AS row_count FROM customer_history
    UNION ALL SELECT 'account_history', count(*) FROM account_history
    UNION ALL SELECT 'merge_card_history', count(*) FROM merge_card_history
    UNION ALL SELECT 'reference_history', count(*) FROM reference_history
    UNION ALL SELECT 'balance_observations', count(*) FROM balance_observations
    UNION ALL SELECT 'customer_bands', count(*) FROM customer_bands
    UNION ALL SELECT 'silver_transactions', count(*) FROM silver_transactions
    UNION ALL SELECT 'silver_payments', count(*) FROM silver_payments
    UNION ALL SELECT 'daily_fx_calendar', count(*) FROM daily_fx_calendar
    UNION ALL SELECT 'silver_card_settlements', count(*) FROM silver_card_settlements
    UNION ALL SELECT 'silver_settlement_totals', count(*) FROM silver_settlement_totals
    UNION ALL SELECT 'sanctions_names', count(*) FROM sanctions_names
    UNION ALL SELECT 'macro_observed_intervals', count(*) FROM macro_observed_intervals
    UNION ALL SELECT 'gl_transactions', count(*) FROM current_gl_transactions
    UNION ALL SELECT 'loan_applications', count(*) FROM current_loan_applications
    UNION ALL SELECT 'login_sessions', count(*) FROM current_login_sessions
    UNION ALL SELECT 'account_holders', count(*) FILTER (NOT deleted)
              FROM (SELECT arg_min(is_deleted, batch_id) AS deleted FROM account_holders GROUP BY account_holder_id,
                  updated_at)
)
