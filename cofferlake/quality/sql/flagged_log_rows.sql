SELECT *, batch_id > min(batch_id) OVER (PARTITION BY entity, record_key, updated_at) AS is_re_read,
       count(DISTINCT state) OVER (PARTITION BY entity, record_key, updated_at) > 1 AS is_disputed
FROM core_log_rows
