WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, batch_id, record_key ORDER BY updated_at DESC) AS n
           FROM core_log_rows
), judged AS (
    SELECT *, min(n) FILTER (null_column IS NULL) OVER (PARTITION BY entity, batch_id, record_key) AS lands
           FROM numbered
)
SELECT entity, batch_id, record_key, updated_at, if(n > lands, key_column, null_column) AS column_name,
       if(n > lands, 'primary key is duplicated within the batch', 'null in a non-nullable column') AS reason
FROM judged WHERE n IS DISTINCT FROM lands
