SELECT kind, batch_id, rate_date, quote_currency, base_currency, rate
FROM quoted_rates ANTI JOIN failed_feed_batches USING (kind, batch_id)
WHERE rate IS NOT NULL AND rate_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, batch_id, rate_date, quote_currency ORDER BY payload_id, entry_no) = 1
