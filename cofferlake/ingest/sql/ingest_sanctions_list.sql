SELECT publisher_version, doc ->> 'id' AS entity_id, published_at, doc ->> 'schema' AS entity_schema,
       doc ->> 'caption' AS caption, try_cast(doc ->> 'first_seen' AS TIMESTAMPTZ) AS first_seen,
       try_cast(doc ->> 'last_change' AS TIMESTAMPTZ) AS last_change,
       from_json(doc -> '$.properties.name', '["VARCHAR"]') AS "names",
       from_json(doc -> '$.properties.alias', '["VARCHAR"]') AS aliases,
       from_json(doc -> '$.properties.birthDate', '["VARCHAR"]') AS birth_dates,
       from_json(doc -> '$.properties.topics', '["VARCHAR"]') AS topics
FROM feed_documents JOIN landed_snapshots USING (payload_id)
WHERE json_type(doc, ['id', 'schema', 'caption', 'datasets', 'referents']) = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'ARRAY',
    'ARRAY']
  AND first_seen IS NOT NULL AND (doc ->> 'first_seen') LIKE '____-__-__T__:__%'
  AND last_change IS NOT NULL AND (doc ->> 'last_change') LIKE '____-__-__T__:__%'
QUALIFY row_number() OVER (PARTITION BY payload_id, entity_id ORDER BY line_no) = 1
