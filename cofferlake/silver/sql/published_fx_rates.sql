WITH picked AS (
    SELECT quote_currency AS currency_code, rate_date, rate FROM landed_rates WHERE base_currency = 'EUR' AND rate > 0
    QUALIFY row_number() OVER (PARTITION BY quote_currency, rate_date ORDER BY batch_id, rate) = 1
)
SELECT *, timezone('Europe/Berlin', rate_date + TIME '16:00') AS published_at,
       timezone('Europe/Berlin', rate_date + [1, 1, 1, 1, 3, 2,
       1][isodow(rate_date)] + TIME '16:00') AS next_published_at,
       rate_date = max(rate_date) OVER () AS is_latest_publication
FROM picked
