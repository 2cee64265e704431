WITH judged AS (
    SELECT f.*, v.is_breaking, arrival > min(arrival) OVER (PARTITION BY checksum) AS is_copy
    FROM clearing_files f JOIN clearing_file_verdicts v USING (delivery_id)
)
SELECT *, CASE WHEN is_copy THEN 'duplicate'
               WHEN fault IS NOT NULL THEN 'malformed'
               WHEN EXISTS (SELECT 1 FROM judged e
                            WHERE e.arrival < d.arrival AND NOT e.is_copy AND NOT e.is_breaking
                              AND e.settlement_date = d.settlement_date AND e.file_sequence = d.file_sequence
                              AND e.revision = d.revision) THEN 'conflict'
               WHEN is_breaking THEN 'breaking_drift' ELSE 'landed' END AS outcome
FROM judged d
