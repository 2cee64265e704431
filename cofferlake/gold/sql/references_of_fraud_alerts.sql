SELECT transaction_id, alert_no, alerted_at, dispositioned_at, coalesce(alerted_at, booked_at) AS instant,
       fraud_rule_code AS detection_rule, card_id AS card, customer_id AS customer
FROM decoded_alerts JOIN current_transactions USING (transaction_id) LEFT JOIN primary_holders USING (account_id)
