WITH paired AS (
    SELECT seen.*, agreed.version AS contract_version, agreed.primary_key AS agreed_key, agreed.fields AS agreed_fields
    FROM source_shapes seen
    LEFT JOIN source_shapes agreed ON agreed.kind = 'contract' AND agreed.entity = seen.entity
        AND agreed.fields IS NOT NULL AND coalesce(agreed.in_force_from <= seen.ingest_date, true)
    WHERE seen.kind = 'catalogue' AND seen.fields IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seen.payload_id ORDER BY agreed.version DESC, agreed.payload_id) = 1
), found(payload_id, column_name, kind) AS (
    SELECT payload_id, name, CASE WHEN a.type IS NULL THEN 'additive' WHEN s.type IS NULL THEN 'column_removed'
                                  ELSE 'type_changed' END
    FROM (SELECT payload_id, unnest(fields, recursive := true) FROM paired WHERE contract_version IS NOT NULL) s
    FULL JOIN (SELECT payload_id, unnest(agreed_fields, recursive := true) FROM paired) a USING (payload_id, name)
    WHERE a.type IS DISTINCT FROM s.type
    UNION SELECT payload_id, primary_key, 'primary_key_changed' FROM paired WHERE primary_key <> agreed_key
    UNION SELECT payload_id, '*', 'no_contract' FROM paired WHERE contract_version IS NULL
)
SELECT found.*, entity, batch_id, contract_version, found.kind <> 'additive' AS is_breaking
FROM found JOIN paired USING (payload_id)
