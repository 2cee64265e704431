-- What the sketches of the monthly profile estimate.
SELECT date_trunc('month', booked_at)::DATE AS "month", currency_code, count(DISTINCT account_id) AS accounts,
       list(abs(signed_amount) ORDER BY abs(signed_amount)) AS amounts
FROM posted_movements WHERE source_entity_code = 'transaction' GROUP BY ALL
