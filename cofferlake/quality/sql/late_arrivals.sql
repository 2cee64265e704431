WITH appearances AS (
    SELECT * FROM (SELECT 'transactions' AS entity, transaction_id AS id, ingest_date, batch_id, updated_at,
           booked_at AS happened_at FROM transactions
                   UNION ALL SELECT 'payments', payment_id, ingest_date, batch_id, updated_at, initiated_at
                       FROM payments)
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY ingest_date, batch_id, updated_at) = 1
        AND ingest_date > min(ingest_date) OVER (PARTITION BY entity)
)
SELECT *, records / sum(records) OVER (PARTITION BY entity) AS "share", lag_days > 0 AS is_late
FROM (SELECT entity, greatest(ingest_date - happened_at::DATE, 0)::INT AS lag_days, count(*) AS records FROM appearances
    GROUP BY ALL)
