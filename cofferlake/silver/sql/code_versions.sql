SELECT *, if(lag(updated_at) OVER w IS NULL, TIMESTAMPTZ '1900-01-01 00:00:00+00', updated_at) AS valid_from,
       coalesce(lead(updated_at) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM (SELECT * FROM ref_codes QUALIFY row_number() OVER (PARTITION BY ref_table, code,
    updated_at ORDER BY batch_id) = 1)
WINDOW w AS (PARTITION BY ref_table, code ORDER BY updated_at)
