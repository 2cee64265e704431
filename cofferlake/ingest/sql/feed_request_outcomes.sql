SELECT payload_id, kind, batch_id, request_key,
       CASE WHEN kind = 'fx_daily' AND http_status = 404 THEN 'absent_no_publication'
            WHEN payload_id IN (SELECT payload_id FROM failed_requests) THEN 'failed'
            WHEN kind = 'fx_daily' AND (try_cast(body AS JSON) ->> 'date') <> request_key THEN 'absent_no_publication'
            WHEN failed THEN 'discarded' ELSE 'landed' END AS outcome,
       if(failed, 'failed', 'registered') AS batch_status
FROM source_payloads LEFT JOIN (SELECT *, true AS failed FROM failed_feed_batches) USING (kind, batch_id)
WHERE kind IN ('fx_daily', 'fx_range', 'macro')
