SELECT settlement_date, file_sequence, max(revision) AS revision
FROM (SELECT * FROM landed_trailers UNION ALL BY NAME SELECT * FROM clearing_detail_records) GROUP BY ALL
