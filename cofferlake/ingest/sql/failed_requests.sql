SELECT payload_id, kind, batch_id FROM source_payloads
WHERE kind IN ('fx_daily', 'fx_range', 'macro')
  AND (NOT coalesce(http_status = 200 OR (http_status = 404 AND kind = 'fx_daily'), false)
       OR payload_id IN (SELECT payload_id FROM feed_shape_drift WHERE is_breaking))
