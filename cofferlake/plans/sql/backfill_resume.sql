SELECT entity, ingest_date, if(ingest_date < DATE '2026-08-20', 1, 2) AS invocation,
       count(*) FILTER (status = 'registered') AS registered_batches,
       count(*) FILTER (status = 'failed') AS failed_batches,
       sum(rows_landed)::BIGINT AS bronze_rows
FROM ingest_core_banking GROUP BY ALL
