SELECT entity, column_name, count(DISTINCT token) AS tokens,
       count(DISTINCT token) FILTER (is_erased) AS unresolved_tokens,
       count(DISTINCT record_key) FILTER (is_erased) AS affected_keys
FROM (SELECT *, token IN (SELECT token FROM erase_subjects) AS is_erased FROM identifier_sightings)
GROUP BY ALL
