SELECT scope, count(is_fraud) AS decided, count(*) FILTER (is_fraud) AS confirmed,
       confirmed / nullif(decided, 0) AS fraud_rate,
       1.96 * sqrt(fraud_rate * (1 - fraud_rate) / decided) AS half_width, fraud_rate BETWEEN 0.42 AND 0.78 AS in_band,
       min(lag_days)::INT AS min_lag_days, avg(lag_days) AS mean_lag_days, max(lag_days)::INT AS max_lag_days
FROM unnest(['all', 'seasoned']) scopes(scope)
LEFT JOIN (SELECT *, dispositioned_at::DATE - alerted_at::DATE AS lag_days FROM decoded_alerts WHERE is_final)
    ON scope = 'all' OR alerted_at::DATE <= DATE '2026-09-04'
GROUP BY scope
