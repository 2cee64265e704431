WITH windows AS (
    SELECT entity, batch_id, max(max(updated_at)) OVER (PARTITION BY entity ORDER BY batch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS opens
    FROM core_log_rows GROUP BY entity, batch_id
), cells AS (
    SELECT entity, batch_id, updated_at::DATE AS source_date,
           coalesce(opens <= date_trunc('day', updated_at), true) AS covers, count(*) AS n
    FROM core_log_rows JOIN windows USING (entity, batch_id) GROUP BY ALL
), claims AS (
    SELECT entity, updated_at::DATE AS source_date, count(DISTINCT (record_key, updated_at)) AS rows_claimed
           FROM core_log_rows GROUP BY ALL
)
SELECT entity, source_date, rows_claimed, coalesce(max(n) FILTER (covers), 0) AS rows_read,
       rows_read - rows_claimed AS difference,
       count(*) AS batches, count(*) FILTER (NOT covers) AS partial_batches,
       coalesce(sum(n) FILTER (NOT covers), 0)::BIGINT AS rows_re_read
FROM cells JOIN claims USING (entity, source_date) GROUP BY 1, 2, 3
