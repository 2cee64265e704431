SELECT gl_transaction_id, entry_no, posting_date, gl_account_code, entry_side_code, amount,
       timezone('UTC', posting_date + TIME '23:59:59') AS instant, account_id AS account,
       entry_currency_code AS currency
FROM ledger_entries
