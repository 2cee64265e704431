SELECT d.checksum, settlement_date, file_sequence, revision, rows_landed, rows_quarantined,
       (SELECT coalesce(sum(settlement_amount), 0) FROM clearing_detail_records r
       WHERE r.delivery_id = d.delivery_id) AS landed_amount
FROM ingest_card_settlements d JOIN clearing_files USING (delivery_id) WHERE outcome = 'landed'
