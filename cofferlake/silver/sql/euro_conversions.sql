WITH facts(kind, id, happened_at, amount, currency, type_code) AS (
    SELECT 'transaction', transaction_id, booked_at, transaction_amount, transaction_currency_code,
           transaction_type_code
    FROM current_transactions
    UNION ALL SELECT 'payment', payment_id, initiated_at, payment_amount, payment_currency_code, payment_type_code
    FROM current_payments
), rated AS (
    SELECT *, replace(amount::VARCHAR, '.', '')::HUGEINT * 100000000 AS a, replace(rate::VARCHAR, '.', '')::HUGEINT AS r
    FROM facts ASOF LEFT JOIN (SELECT * FROM published_fx_rates WHERE currency_code <> 'EUR')
        ON currency = currency_code AND happened_at >= published_at
)
SELECT kind, id, t.is_customer_initiated,
       if(currency = 'EUR', amount, (sign(a) * ((2 * abs(a) + r) // (2 * r)))::DECIMAL(30, 0) * 0.0001)::DECIMAL(18,
       4) AS amount_eur,
       if(currency = 'EUR', 1, rated.rate)::DECIMAL(18, 8) AS fx_rate, rate_date AS fx_rate_date,
       coalesce(rate_date <> happened_at::DATE, false) AS fx_is_carried, currency <> 'EUR'
       AND r IS NULL AS fx_is_missing,
       coalesce(is_latest_publication AND happened_at > next_published_at, false) AS fx_is_provisional
FROM rated LEFT JOIN code_versions t
    ON t.ref_table = kind || '_types' AND t.code = type_code AND t.valid_from <= happened_at
    AND happened_at < t.valid_to
