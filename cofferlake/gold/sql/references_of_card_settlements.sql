SELECT settlement_date, file_sequence, transaction_reference, transaction_id, network, settlement_amount,
       timezone('UTC', clearing_date + TIME '23:59:59') AS instant,
       card_id AS card, merchant_code AS merchant, settlement_currency AS currency
FROM silver_card_settlements
