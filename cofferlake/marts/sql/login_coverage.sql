SELECT date_trunc('month', booked_at)::DATE AS "month", count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT transaction_id) FILTER (started_at IS NOT NULL) AS covered, covered / transactions AS "share"
FROM freely_priced_transactions t JOIN primary_holders h USING (account_id)
LEFT JOIN current_login_sessions s ON s.customer_id = h.customer_id AND started_at <= booked_at
    AND started_at > booked_at - INTERVAL 24 HOUR
WHERE t.channel_code IN ('mobile_app', 'web', 'ecommerce') AND NOT coalesce(is_card_present, false)
  AND transaction_type_code IN (SELECT code FROM current_codes WHERE ref_table = 'transaction_types'
  AND is_customer_initiated)
GROUP BY 1
