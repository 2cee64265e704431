SELECT code AS merchant_code, valid_from, valid_to, name AS merchant_name,
       trim(regexp_replace(upper(strip_accents(name)), '\s+', ' ', 'g'), ' ') AS name_normalised, mcc_code, country_code
FROM code_versions WHERE ref_table = 'merchants'
