WITH kept AS (
    SELECT * FROM (
        SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (installments, created_at, updated_at, batch_id,
               ingest_date))))::VARCHAR AS state,
               to_json([installments])::VARCHAR AS schedule
        FROM observed_loan_applications)
    WINDOW w AS (PARTITION BY loan_application_id ORDER BY updated_at)
    QUALIFY NOT coalesce(NOT is_deleted AND state = lag(state) OVER w AND schedule <> lag(schedule) OVER w, false)
)
SELECT loan_application_id,
       if(count(*) FILTER (NOT is_deleted) OVER v = 1, TIMESTAMPTZ '1900-01-01 00:00:00+00', updated_at) AS valid_from,
       coalesce(lead(updated_at) OVER v, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
       lead(updated_at) OVER v IS NULL AS is_current,
       loan_application_status_code, loan_id, loan_status_code, principal_amount, nominal_annual_rate, written_off_date
FROM kept
WINDOW v AS (PARTITION BY loan_application_id ORDER BY updated_at)
QUALIFY NOT is_deleted
