SELECT 'underwriting' AS mart,
       CASE WHEN is_approved THEN 'approved' WHEN is_decided THEN 'declined' ELSE loan_application_status_code END
           AS category,
       date_trunc('month', coalesce(decided_at, applied_at))::DATE AS "month", customer_id, risk_band_code AS "value"
FROM current_loan_applications
LEFT JOIN current_codes ON ref_table = 'loan_application_statuses' AND code = loan_application_status_code
WHERE is_approved OR is_decided OR loan_application_status_code IN ('withdrawn', 'expired')
UNION ALL
SELECT 'alert_performance', fraud_rule_code, date_trunc('month', dispositioned_at)::DATE, customer_id,
       if(is_fraud, 'confirmed', 'dismissed')
FROM decoded_alerts JOIN current_transactions USING (transaction_id) LEFT JOIN primary_holders USING (account_id)
WHERE is_final AND alerted_at IS NOT NULL AND dispositioned_at IS NOT NULL
