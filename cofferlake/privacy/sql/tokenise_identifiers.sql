SELECT DISTINCT entity, record_key, column_name, token FROM identifier_sightings
