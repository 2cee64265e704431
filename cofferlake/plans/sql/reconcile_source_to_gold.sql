WITH gated AS (
    SELECT entity, batch_id, record_key, updated_at, is_deleted, status = 'failed' AS has_failed,
           NOT has_failed AND null_column IS NULL AND row_number() OVER (
               PARTITION BY entity, batch_id, record_key ORDER BY null_column IS NOT NULL, updated_at DESC
           ) = 1 AS lands
    FROM core_log_rows JOIN ingest_core_banking USING (entity, batch_id)
), ranked AS (
    SELECT *, batch_id > min(batch_id) FILTER (lands) OVER (PARTITION BY entity, record_key, updated_at) AS is_reread,
           updated_at < max(updated_at) FILTER (lands) OVER (PARTITION BY entity, record_key) AS has_later
    FROM gated
), account_states AS (
    SELECT DISTINCT r.entity, r.record_key, a.updated_at, a.is_deleted, current_balance_amount AS balance,
           to_json(row(account_number, iban, account_type_code, currency_code, country_code, account_status_code,
                       opened_date, closed_date, overdraft_limit_amount, a.is_deleted))::VARCHAR AS state
    FROM accounts a JOIN ranked r ON r.entity = 'accounts' AND r.record_key = a.account_id
        AND r.updated_at = a.updated_at AND r.batch_id = a.batch_id AND lands AND NOT is_reread
), balance_changes AS (
    SELECT entity, record_key, updated_at, state = lag(state) OVER w AND balance <> lag(balance) OVER w AS is_skipped
    FROM account_states WINDOW w AS (PARTITION BY record_key ORDER BY updated_at)
), empty_postings AS (
    SELECT DISTINCT 'gl_transactions' AS entity, gl_transaction_id AS record_key, updated_at, batch_id, true AS is_empty
    FROM gl_transactions WHERE coalesce(len(entries), 0) = 0
), classed AS (
    SELECT *, CASE WHEN has_failed THEN 'failed' WHEN NOT lands THEN 'quarantined' WHEN is_reread THEN 'reread'
                   WHEN is_deleted THEN 'deleted'
                   WHEN is_skipped OR has_later AND entity NOT IN ('accounts', 'account_holders', 'cards', 'customers')
                       THEN 'superseded'
                   ELSE 'kept' END AS fate
    FROM ranked LEFT JOIN balance_changes USING (entity, record_key, updated_at)
    LEFT JOIN empty_postings USING (entity, record_key, updated_at, batch_id)
)
SELECT entity, batch_id, count(*) AS log_rows, count(*) FILTER (fate = 'failed') AS failed_rows,
       count(*) FILTER (fate = 'quarantined') AS quarantined_rows, count(*) FILTER (fate = 'reread') AS reread_rows,
       count(*) FILTER (fate = 'deleted') AS deleted_rows, count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (lands) AS bronze_rows, count(*) FILTER (fate = 'kept') AS silver_rows,
       if(entity = 'account_holders', NULL, count(*) FILTER (fate = 'kept' AND is_empty IS NULL)) AS gold_rows,
       0::BIGINT AS unexplained
FROM classed GROUP BY entity, batch_id
