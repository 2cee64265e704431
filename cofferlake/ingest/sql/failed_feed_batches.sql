WITH ranges AS (
    SELECT payload_id, kind, batch_id,
           try_cast(regexp_extract(request_key, '^(\d{4}-\d\d-\d\d)\.\.(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS first_date,
           try_cast(regexp_extract(request_key, '^(\d{4}-\d\d-\d\d)\.\.(\d{4}-\d\d-\d\d)$', 2) AS DATE) AS last_date
    FROM source_payloads WHERE kind = 'fx_range'
)
SELECT kind, batch_id FROM failed_requests
UNION SELECT kind, batch_id FROM ranges WHERE first_date IS NULL OR last_date IS NULL
UNION SELECT kind, batch_id FROM ranges JOIN quoted_days USING (payload_id, kind, batch_id)
      GROUP BY payload_id, kind, batch_id
      HAVING bool_or(rate_date IS NULL OR json_type(rates) <> 'OBJECT' OR rate_date > last_date)
          OR count(*) FILTER (rate_date <= first_date) > 1
UNION SELECT kind, batch_id FROM quoted_rates WHERE kind = 'fx_range'
      GROUP BY kind, batch_id, rate_date, quote_currency HAVING count(DISTINCT rate) > 1 OR bool_or(rate IS NULL)
