SELECT entity, record_key, updated_at, count(DISTINCT state) AS states, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id
FROM core_log_rows GROUP BY ALL HAVING states > 1
