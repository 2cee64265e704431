WITH kept AS (
    SELECT * FROM (
        SELECT *, to_json(row(account_number, iban, account_type_code, currency_code, country_code, account_status_code,
                              opened_date, closed_date, overdraft_limit_amount))::VARCHAR AS state
        FROM observed_accounts)
    WINDOW w AS (PARTITION BY account_id ORDER BY updated_at)
    QUALIFY NOT coalesce(NOT is_deleted AND NOT lag(is_deleted) OVER w AND state = lag(state) OVER w
                         AND current_balance_amount <> lag(current_balance_amount) OVER w, false)
)
SELECT account_id,
       if(count(*) FILTER (NOT is_deleted) OVER v = 1, TIMESTAMPTZ '1900-01-01 00:00:00+00', updated_at) AS valid_from,
       coalesce(lead(updated_at) OVER v, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
       lead(updated_at) OVER v IS NULL AS is_current,
       batch_id, account_type_code, currency_code, country_code, account_status_code, closed_date,
       overdraft_limit_amount
FROM kept
WINDOW v AS (PARTITION BY account_id ORDER BY updated_at)
QUALIFY NOT is_deleted
