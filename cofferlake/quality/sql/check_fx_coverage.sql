SELECT currency_code, first_rate_date, last_rate_date, coalesce(n_days, 0) AS calendar_days, longest_carry_days,
       0::BIGINT AS disagreeing_days, coalesce(n_misquoted, 0) AS quotes_not_per_euro, coalesce(n, 0) AS movements,
       coalesce(n_missing, 0) AS unconverted, coalesce(n_provisional, 0) AS provisional
FROM (SELECT currency_code, min(fx_rate_date) AS first_rate_date, max(fx_rate_date) AS last_rate_date,
    count(*) AS n_days,
             max(calendar_date - fx_rate_date)::INT AS longest_carry_days
      FROM daily_fx_calendar GROUP BY ALL)
FULL JOIN (SELECT coalesce(transaction_currency_code, payment_currency_code) AS currency_code, count(*) AS n,
                  count(*) FILTER (fx_is_missing) AS n_missing, count(*) FILTER (fx_is_provisional) AS n_provisional
           FROM (SELECT * FROM silver_transactions UNION ALL BY NAME SELECT * FROM silver_payments)
               GROUP BY ALL) USING (currency_code)
FULL JOIN (SELECT if(quote_currency = 'EUR', base_currency, quote_currency) AS currency_code, count(*) AS n_misquoted
           FROM landed_rates WHERE base_currency IS DISTINCT FROM 'EUR' GROUP BY ALL) USING (currency_code)
WHERE currency_code <> 'EUR'
