WITH entities(entity) AS (
    SELECT unnest(['transactions', 'payments', 'accounts', 'account_holders', 'cards', 'customers', 'gl_transactions',
                   'loan_applications', 'login_sessions'])
), repeated AS (
    SELECT entity FROM core_log_rows GROUP BY entity, batch_id, record_key HAVING count(*) > 1
), results(entity, check_name, violations) AS (
    SELECT entity, 'unique_key', (SELECT count(*) FROM repeated r WHERE r.entity = e.entity) FROM entities e
    UNION ALL SELECT entity, 'not_null', (SELECT count(null_column) FROM core_log_rows r WHERE r.entity = e.entity)
        FROM entities e
    UNION ALL SELECT entity, 'min_rows', ((SELECT count(*) FROM current_log_rows r
        WHERE r.entity = e.entity) < 100)::INT FROM entities e
    UNION ALL SELECT 'transactions', 'flag_split', (count(is_card_present) < count(*) OR count(*) FILTER (is_card_present) < 10
                                                    OR count(*) FILTER (NOT is_card_present) < 10)::INT
              FROM current_transactions WHERE card_id IS NOT NULL
)
SELECT *, violations = 0 AS passed FROM results
