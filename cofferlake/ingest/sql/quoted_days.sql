-- Numbers are wrapped as text first, because DuckDB's JSON reader would pass them through a double.
WITH exact AS (
    SELECT *, try_cast(regexp_replace(body, '":\s*(-?\d[\d.eE+-]*)', '":{"digits":"\1"}', 'g') AS JSON) -> 'rates'
           AS sent
    FROM feed_documents JOIN source_payloads USING (payload_id, kind, batch_id, request_key) WHERE kind LIKE 'fx%'
)
SELECT *, if(regexp_full_match(day_text, '\d{4}-\d\d-\d\d'), try_cast(day_text AS DATE), NULL) AS rate_date
FROM (SELECT payload_id, kind, batch_id, doc ->> 'base' AS base_currency, request_key AS day_text, sent AS rates
      FROM exact WHERE kind = 'fx_daily' AND (doc ->> 'date') = request_key
      UNION ALL
      SELECT payload_id, kind, batch_id, doc ->> 'base', unnest(json_keys(sent)), unnest(sent -> '$.*')
      FROM exact WHERE kind = 'fx_range')
