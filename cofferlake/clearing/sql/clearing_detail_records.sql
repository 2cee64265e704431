SELECT delivery_id, line_no, settlement_date, file_sequence, revision,
       shown ->> 'transaction_reference' AS transaction_reference,
       try_cast(sent ->> 'transaction_date' AS DATE) AS transaction_date,
       try_cast(sent ->> 'clearing_date' AS DATE) AS clearing_date,
       shown ->> 'network' AS network, card_token AS card_reference, shown ->> 'masked_pan' AS masked_pan,
       nullif(shown ->> 'merchant_category_code', '') AS merchant_category_code, shown ->> 'presentment' AS presentment,
       shown ->> 'settlement_currency' AS settlement_currency,
       try_cast(sent ->> 'settlement_amount' AS DECIMAL(18, 4)) AS settlement_amount, raw_payload
FROM judged_details JOIN delivery_outcomes USING (delivery_id)
WHERE outcome = 'landed' AND line_no = landing_line
