SELECT DISTINCT customer_id, "month" FROM active_account_months JOIN account_owners USING (account_id)
