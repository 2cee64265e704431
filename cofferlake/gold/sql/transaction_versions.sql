-- The transaction fact without its surrogate keys.
WITH links AS (
    SELECT transaction_id, booked_at, amount_eur, unnest(['account', 'card', 'merchant', 'customer']) AS kind,
           unnest([account_id::VARCHAR, card_id::VARCHAR, merchant_code, coalesce(customer_id::VARCHAR, '?')]) AS wanted
    FROM conformed_transactions LEFT JOIN primary_holders USING (account_id)
)
SELECT transaction_id, booked_at::DATE AS booking_date, amount_eur,
       min(valid_from) FILTER (kind = 'account') AS account_version,
       min(valid_from) FILTER (kind = 'card') AS card_version,
       min(valid_from) FILTER (kind = 'merchant') AS merchant_version,
       min(valid_from) FILTER (kind = 'customer') AS customer_version,
       (count(wanted) - count(valid_from))::INT AS unknown_keys
FROM links LEFT JOIN dimension_versions
    ON dimension = kind AND durable_key = wanted AND valid_from <= booked_at AND booked_at < valid_to
GROUP BY ALL
