SELECT grouped_by, group_value, count(*) AS batches, sum(rows_read)::BIGINT AS rows_read,
       sum(rows_landed)::BIGINT AS rows_landed, sum(rows_quarantined)::BIGINT AS rows_quarantined
FROM (SELECT 'entity' AS grouped_by, entity AS group_value, * FROM ingest_core_banking WHERE status = 'registered'
      UNION ALL SELECT 'ingest_date', ingest_date::VARCHAR, * FROM ingest_core_banking WHERE status = 'registered'
      UNION ALL SELECT 'status', status, * FROM ingest_core_banking)
GROUP BY ALL
