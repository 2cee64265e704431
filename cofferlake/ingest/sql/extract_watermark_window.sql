SELECT transaction_id, updated_at, account_id, transaction_status_code, transaction_amount, is_deleted,
       coalesce(updated_at <= mark, false) AS is_overlap
FROM transactions, (SELECT max(updated_at) AS mark FROM transactions WHERE ingest_date <= DATE '2026-08-31')
WHERE mark IS NULL OR updated_at >= mark - INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY transaction_id, updated_at ORDER BY batch_id) = 1
