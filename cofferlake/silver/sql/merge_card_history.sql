SELECT card_id,
       if(count(*) FILTER (NOT is_deleted) OVER w = 1, TIMESTAMPTZ '1900-01-01 00:00:00+00', updated_at) AS valid_from,
       coalesce(lead(updated_at) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current,
       batch_id, token AS card_reference, account_id, card_product_code, card_status_code
FROM observed_cards c LEFT JOIN value_tokens ON raw_value = c.card_reference
WINDOW w AS (PARTITION BY card_id ORDER BY updated_at)
QUALIFY NOT is_deleted
