SELECT a.*, coalesce(is_final, false) AS is_final, coalesce(is_confirmed_fraud, false) AS is_fraud
FROM (SELECT transaction_id, generate_subscripts(fraud_alerts, 1)::INT AS alert_no,
    unnest(fraud_alerts, recursive := true)
      FROM current_transactions) a
LEFT JOIN current_codes ON ref_table = 'fraud_dispositions' AND code = fraud_disposition_code
