WITH files AS (
    SELECT *, [f FOR f IN field_names IF list_contains(second_layout, f)] <> second_layout AS still_breaks,
           outcome IN ('malformed', 'conflict', 'breaking_drift') AS is_parked
    FROM delivery_outcomes
), retried AS (
    SELECT delivery_id, d.outcome AS first_outcome, if(contract_version = 2, 'parked', 'reattempted') AS sighting,
           CASE WHEN contract_version = 2 OR fault IS NOT NULL THEN d.outcome
                WHEN EXISTS (SELECT 1 FROM files e
                             WHERE e.settlement_date = d.settlement_date AND e.file_sequence = d.file_sequence
                               AND e.revision = d.revision
                               AND (e.outcome = 'landed' OR (e.is_parked AND e.contract_version = 1 AND e.fault IS NULL
                                                             AND NOT e.still_breaks
                                                             AND e.arrival < d.arrival))) THEN 'conflict'
                WHEN still_breaks THEN 'breaking_drift' ELSE 'landed' END AS outcome
    FROM files d WHERE is_parked
)
SELECT *, (SELECT count(*) FROM judged_details r
           WHERE r.delivery_id = d.delivery_id AND line_no = landing_line AND outcome = 'landed') AS rows_landed
FROM retried d
