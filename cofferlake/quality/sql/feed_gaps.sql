WITH landed AS (SELECT settlement_date, arrived_at::DATE AS arrived_on FROM delivery_outcomes WHERE outcome = 'landed')
SELECT 'clearing' AS feed, gap_date, 'no_arrival_within_window' AS state, min(arrived_on) AS filled_on
FROM (SELECT unnest(generate_series(min(settlement_date), DATE '2026-09-18', INTERVAL 1 DAY))::DATE AS gap_date
    FROM landed)
LEFT JOIN landed ON settlement_date = gap_date GROUP BY gap_date HAVING count(*) FILTER (arrived_on <= gap_date) = 0
UNION ALL
SELECT 'fx', unnest(generate_series(coalesce(max(try_cast(request_key AS DATE)) + 1, DATE '2026-09-18'),
       DATE '2026-09-18',
                                    INTERVAL 1 DAY))::DATE, 'owed', NULL
FROM source_payloads ANTI JOIN failed_feed_batches USING (kind, batch_id)
WHERE kind = 'fx_daily' AND regexp_full_match(request_key, '\d{4}-\d\d-\d\d')
