-- One row per answered request and per line of a sanctions list; doc is null unless it is a JSON object.
SELECT payload_id, kind, batch_id, request_key, line_no,
       if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
FROM (SELECT payload_id, kind, batch_id, request_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT *, if(kind = 'sanctions', string_split(body, chr(10)), [body]) AS lines FROM source_payloads
            WHERE kind = 'sanctions' OR (kind IN ('fx_daily', 'fx_range', 'macro') AND http_status = 200)))
