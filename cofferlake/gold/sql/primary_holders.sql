SELECT account_id, min(customer_id) AS customer_id FROM bridge_account_holder WHERE is_primary GROUP BY ALL
