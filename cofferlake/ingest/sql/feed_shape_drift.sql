WITH agreed(kind, key_name) AS (
    SELECT 'fx_daily', unnest(['amount', 'base', 'date', 'rates'])
    UNION ALL SELECT 'fx_range', unnest(['amount', 'base', 'start_date', 'end_date', 'rates'])
    UNION ALL SELECT 'macro', unnest(['realtime_start', 'realtime_end', 'observation_start', 'observation_end', 'units',
        'output_type', 'file_type', 'order_by', 'sort_order', 'count', 'offset', 'limit', 'observations'])
    UNION ALL SELECT 'sanctions',
        unnest(['id', 'schema', 'caption', 'datasets', 'referents', 'first_seen', 'last_change', 'properties'])
), typed AS (
    SELECT payload_id, kind, key_name, json_type(doc, '$.' || key_name) AS type
    FROM feed_documents JOIN agreed USING (kind) WHERE doc IS NOT NULL
), found(payload_id, key_name, drift, kind) AS (
    SELECT payload_id, '*', 'type_change', kind FROM feed_documents WHERE doc IS NULL AND kind <> 'sanctions'
    UNION SELECT payload_id, key_name, 'removed_column', kind FROM typed WHERE type IS NULL
    UNION SELECT payload_id, key_name, 'type_change', kind FROM typed
          WHERE kind LIKE 'fx%' AND CASE key_name WHEN 'amount' THEN type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                                  WHEN 'rates' THEN type <> 'OBJECT' ELSE type <> 'VARCHAR' END
    UNION SELECT payload_id, key_name, 'additive', kind
          FROM (SELECT payload_id, kind, unnest(json_keys(doc)) AS key_name FROM feed_documents WHERE kind <> 'macro')
          ANTI JOIN agreed USING (kind, key_name)
)
SELECT *, drift <> 'additive' AS is_breaking FROM found
