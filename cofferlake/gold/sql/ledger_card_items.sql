SELECT gl_transaction_id, entry_no, transaction_id, network, posting_date + 1 AS settlement_date,
       entry_currency_code AS settlement_currency, -amount AS amount
FROM ledger_entries JOIN current_transactions ON source_entity_code = 'transaction'
    AND source_entity_id = transaction_id
JOIN last_card_products USING (card_id)
WHERE gl_account_code = '1000' AND network IS NOT NULL
