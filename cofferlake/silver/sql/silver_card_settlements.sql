SELECT settlement_date, file_sequence, transaction_reference, revision, clearing_date, network, settlement_currency,
       settlement_amount, card_id, transaction_id, merchant_code
FROM clearing_detail_records JOIN winning_revisions USING (settlement_date, file_sequence, revision)
LEFT JOIN (SELECT card_reference, min(card_id) AS card_id FROM merge_card_history GROUP BY ALL) USING (card_reference)
LEFT JOIN (SELECT DISTINCT ON (transaction_reference) transaction_reference, transaction_id, merchant_code
           FROM current_transactions ORDER BY transaction_id) USING (transaction_reference)
