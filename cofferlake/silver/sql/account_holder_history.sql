SELECT account_holder_id,
       if(count(*) FILTER (NOT is_deleted) OVER w = 1, TIMESTAMPTZ '1900-01-01 00:00:00+00', updated_at) AS valid_from,
       coalesce(lead(updated_at) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current, account_id, customer_id, holder_role_code, ownership_weight
FROM (SELECT DISTINCT ON (account_holder_id, updated_at) * FROM account_holders ORDER BY batch_id)
WINDOW w AS (PARTITION BY account_holder_id ORDER BY updated_at)
QUALIFY NOT is_deleted
