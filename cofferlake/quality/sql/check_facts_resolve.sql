WITH facts(relation, kind, id, key_value, happened_at) AS (
    SELECT 'transaction_account', 'account', transaction_id, account_id, booked_at FROM current_transactions
    UNION ALL SELECT 'transaction_card', 'card', transaction_id, card_id, booked_at FROM current_transactions
        WHERE card_id IS NOT NULL
    UNION ALL SELECT 'payment_account', 'account', payment_id, account_id, initiated_at FROM current_payments
    UNION ALL SELECT 'session_customer', 'customer', login_session_id, customer_id, started_at
        FROM current_login_sessions
), counted AS (
    SELECT relation, id, key_value, happened_at, count(valid_from) AS n
    FROM facts LEFT JOIN dimension_versions
        ON dimension = kind AND durable_key = key_value::VARCHAR AND valid_from <= happened_at
        AND happened_at < valid_to
    GROUP BY ALL
)
SELECT relation, key_value, count(*) AS facts, min(happened_at) AS first_at, min(n) AS fewest, max(n) AS most
FROM counted WHERE n <> 1 GROUP BY ALL
