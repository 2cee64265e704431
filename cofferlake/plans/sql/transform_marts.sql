WITH sizes(table_name, row_count) AS (
    SELECT 'account_activity', count(*) FROM account_activity
    UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
    UNION ALL SELECT 'deposit_balances', count(*) FROM deposit_balances
    UNION ALL SELECT 'interchange_revenue', count(*) FROM interchange_revenue
    UNION ALL SELECT 'net_interest', count(*) FROM net_interest
    UNION ALL SELECT 'revenue_per_customer', count(*) FROM revenue_per_customer
    UNION ALL SELECT 'delinquency', count(*) FROM delinquency
    UNION ALL SELECT 'underwriting', count(*) FROM underwriting
    UNION ALL SELECT 'loan_lifecycle', count(*) FROM loan_lifecycle
    UNION ALL SELECT 'alert_performance', count(*) FROM alert_performance
    UNION ALL SELECT 'structuring_candidates', count(*) FROM structuring_candidates
    UNION ALL SELECT 'sanctions_exposure', count(*) FROM sanctions_exposure
    UNION ALL SELECT 'cross_border_payments', count(*) FROM cross_border_payments
    UNION ALL SELECT 'device_risk', count(*) FROM device_risk
    UNION ALL SELECT 'fx_exposure', count(*) FROM fx_exposure
    UNION ALL SELECT 'settlement_reconciliation', count(*) FROM settlement_reconciliation
    UNION ALL SELECT 'gl_integrity', count(*) FROM gl_integrity
    UNION ALL SELECT 'freshness_sla', count(*) FROM freshness_sla
    UNION ALL SELECT 'quality_pass_rate', count(*) FROM quality_pass_rate
)
SELECT *, 0::BIGINT AS repeated_keys FROM sizes
