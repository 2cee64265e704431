SELECT delivery_id, checksum, outcome,
       (SELECT count(*) FROM clearing_records r
        WHERE r.delivery_id = d.delivery_id AND fields[1] = 'D'
            AND outcome IN ('landed', 'breaking_drift')) AS rows_read,
       (SELECT count(*) FROM clearing_detail_records r WHERE r.delivery_id = d.delivery_id) AS rows_landed,
       (SELECT count(*) FROM clearing_quarantine r WHERE r.delivery_id = d.delivery_id) AS rows_quarantined
FROM delivery_outcomes d
