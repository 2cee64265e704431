WITH logged AS (
    SELECT entity, batch_id, min(ingest_date) AS logged_on, count(*) AS n, max(updated_at) AS latest
    FROM core_log_rows GROUP BY ALL
), announced AS (
    SELECT entity, batch_id, min(ingest_date) AS announced_on FROM source_shapes
    WHERE kind = 'catalogue' AND entity IN ('transactions', 'payments', 'accounts', 'account_holders', 'cards',
                                            'customers', 'gl_transactions', 'loan_applications', 'login_sessions')
    GROUP BY ALL
), batches AS (
    SELECT entity, batch_id, coalesce(logged_on, announced_on) AS ingest_date,
           if(broken, 'failed', 'registered') AS status,
           if(broken, 0, coalesce(n, 0)) AS rows_read, if(broken, 0, coalesce(refused, 0)) AS rows_quarantined,
           if(broken, NULL, latest) AS watermark_to
    FROM logged FULL JOIN announced USING (entity, batch_id)
    LEFT JOIN (SELECT entity, batch_id, bool_or(is_breaking) AS broken FROM schema_drift_log
        GROUP BY ALL) USING (entity, batch_id)
    LEFT JOIN (SELECT entity, batch_id, count(*) AS refused FROM quarantine_core_records GROUP BY ALL) USING (entity,
        batch_id)
)
SELECT entity, batch_id, ingest_date, status, rows_read, rows_read - rows_quarantined AS rows_landed, rows_quarantined,
       watermark_to, max(watermark_to) OVER (PARTITION BY entity ORDER BY batch_id) AS watermark
FROM batches
