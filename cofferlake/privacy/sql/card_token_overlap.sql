SELECT token,
       CASE WHEN records IS NULL THEN 'bank_only' WHEN is_known IS NULL THEN 'clearing_only' ELSE 'both' END AS side,
       coalesce(records, 0) AS clearing_records
FROM (SELECT card_reference AS token, count(*) AS records FROM clearing_detail_records GROUP BY ALL)
FULL JOIN (SELECT DISTINCT token, true AS is_known FROM identifier_sightings WHERE entity = 'cards') USING (token)
