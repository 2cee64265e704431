SELECT source_entity_code, source_entity_id, leg, coalesce(booked_at, initiated_at)::DATE AS posting_date,
       CASE WHEN leg = 'customer' THEN '2000'
            WHEN transaction_type_code IN ('account_fee', 'maintenance_fee', 'card_issue_fee') THEN '4100'
            WHEN transaction_type_code = 'fx_markup' THEN '4300'
            WHEN transaction_type_code IN ('interest_posting', 'interest_accrual') THEN '5000'
            WHEN transaction_type_code IN ('chargeback_adjustment', 'write_off', 'internal_reclass') THEN '9000'
            ELSE '1000' END AS gl_account_code,
       if((leg = 'contra') = (signed_amount > 0), 'D', 'C') AS entry_side_code,
       if(leg = 'contra', signed_amount, -signed_amount) AS amount, currency_code,
       if(leg = 'contra', NULL, account_id) AS account_id
FROM posted_movements, unnest(['customer', 'contra']) legs(leg) WHERE signed_amount <> 0
