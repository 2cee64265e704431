WITH early_rates AS (
    SELECT *, rate_date = max(rate_date) OVER () AS was_latest FROM published_fx_rates
           WHERE rate_date <= DATE '2026-09-04'
), paired AS (
    SELECT *, replace(transaction_amount::VARCHAR, '.', '')::HUGEINT * 100000000 AS a,
           replace(rate::VARCHAR, '.', '')::HUGEINT AS r
    FROM silver_transactions ASOF LEFT JOIN early_rates ON transaction_currency_code = currency_code
        AND booked_at >= published_at
    WHERE transaction_currency_code <> 'EUR'
)
SELECT transaction_id, coalesce(was_latest AND booked_at > next_published_at, false) AS was_provisional,
       rate_date AS old_rate_date,
       ((sign(a) * ((2 * abs(a) + r) // (2 * r)))::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4) AS old_amount_eur,
       fx_rate_date AS new_rate_date, amount_eur AS new_amount_eur,
       amount_eur::DECIMAL(38, 4) - old_amount_eur AS difference_eur, fx_is_provisional AS is_provisional
FROM paired WHERE was_provisional OR rate_date IS DISTINCT FROM fx_rate_date
