SELECT account_id, customer_id, ownership_weight FROM bridge_account_holder WHERE is_owner
