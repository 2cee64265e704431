WITH elements AS (
    SELECT payload_id, batch_id, request_key AS series_id, unnest(items) AS item, generate_subscripts(items, 1) AS n
    FROM (SELECT *, doc -> '$.observations[*]' AS items FROM feed_documents
          ANTI JOIN failed_feed_batches USING (kind, batch_id) WHERE kind = 'macro')
), typed AS (
    SELECT *, nullif(nullif(item ->> 'value', '.'), '') AS sent,
           [if(regexp_full_match(d, '\d{4}-\d\d-\d\d'), try_cast(d AS DATE), NULL)
            FOR d IN json_extract_string(item, ['date', 'realtime_start', 'realtime_end'])] AS dates,
           if(regexp_full_match(sent, '-?\d{1,10}(\.\d{1,8}0*)?'), try_cast(sent AS DECIMAL(18, 8)), NULL) AS "value"
    FROM elements
)
SELECT batch_id, series_id, dates[1] AS observation_date, dates[2] AS realtime_start, dates[3] AS realtime_end, "value"
FROM typed WHERE list_count(dates) = 3 AND (sent IS NULL OR "value" IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY batch_id, series_id, dates[1], dates[2] ORDER BY payload_id, n) = 1
