SELECT payment_id, initiated_at::DATE AS initiation_date, payment_type_code, payment_status_code,
       counterparty_country_code, amount_eur, initiated_at AS instant,
       account_id AS account, customer_id AS customer, payment_currency_code AS currency
FROM conformed_payments LEFT JOIN primary_holders USING (account_id)
