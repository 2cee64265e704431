SELECT publisher_version, entity_id, name, max(name_type) AS name_type,
       trim(regexp_replace(upper(strip_accents(name)), '\s+', ' ', 'g'), ' ') AS name_normalised
FROM (SELECT publisher_version, entity_id, unnest("names") AS name, 'name' AS name_type FROM ingest_sanctions_list
      UNION ALL SELECT publisher_version, entity_id, unnest(aliases), 'alias' FROM ingest_sanctions_list)
WHERE name IS NOT NULL GROUP BY ALL
