SELECT DISTINCT raw_value, token FROM identifier_sightings
