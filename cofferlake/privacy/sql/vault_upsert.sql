SELECT token, ingest_date AS first_ingest_date, entity AS first_entity, batch_id AS first_batch_id,
       column_name AS first_column, strlen(raw_value)::INT AS value_bytes
FROM identifier_sightings
QUALIFY row_number() OVER (PARTITION BY token ORDER BY ingest_date, entity, batch_id, column_name) = 1
