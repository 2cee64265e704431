WITH requests AS (
    SELECT * FROM ingest_macro_series
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date, realtime_start ORDER BY batch_id) = 1
), runs AS (
    SELECT series_id, observation_date, "value", min(realtime_start) AS since,
           arg_min(batch_id, realtime_start) AS batch_id
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, observation_date ORDER BY realtime_start)
                  - row_number() OVER (PARTITION BY series_id, observation_date, "value" ORDER BY realtime_start) AS run
          FROM requests)
    GROUP BY series_id, observation_date, "value", run
)
SELECT series_id, observation_date, since AS observed_from_date,
       lead(since, 1, DATE '9999-12-31') OVER w AS observed_to_date,
       "value", lead(since) OVER w IS NULL AS is_latest, batch_id
FROM runs WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY since)
