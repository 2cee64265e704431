SELECT payload_id, kind, request_key AS entity, batch_id, (doc ->> 'version')::INT AS version,
       (doc ->> 'in_force_from')::DATE AS in_force_from, (doc ->> 'ingest_date')::DATE AS ingest_date,
       doc ->> 'primary_key' AS primary_key,
       from_json(doc -> 'columns', '[{"name": "VARCHAR", "type": "VARCHAR"}]') AS fields
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM source_payloads WHERE kind IN ('contract', 'catalogue'))
