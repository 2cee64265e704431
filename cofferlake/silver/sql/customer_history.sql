SELECT customer_id,
       if(count(*) FILTER (NOT is_deleted) OVER w = 1, TIMESTAMPTZ '1900-01-01 00:00:00+00', updated_at) AS valid_from,
       coalesce(lead(updated_at) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current,
       updated_at, batch_id, token AS email, kyc_status_code, risk_band_code, residence_country_code
FROM observed_customers c LEFT JOIN value_tokens ON raw_value = c.email
WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
QUALIFY NOT is_deleted
