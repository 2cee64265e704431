-- The D records of all sound files, with what is wrong with each whatever became of its file.
WITH plain_cells AS (
    SELECT delivery_id, line_no, len(fields) = len(field_names) AS fits, n, field_names[n] AS field_name, f,
           list_contains(field_names, 'card_reference') AS names_the_card,
           left(sha256(outer_pad || unhex(sha256(inner_pad || encode(f)))), 32) AS token
    FROM token_pads, (SELECT *, unnest(fields) AS f, generate_subscripts(fields, 1) AS n FROM clearing_records)
    JOIN clearing_files USING (delivery_id)
    WHERE fields[1] = 'D' AND fault IS NULL
), cells AS (
    SELECT *, f <> '' AND n > 1 AND (NOT fits OR NOT names_the_card OR EXISTS (
        SELECT 1 FROM plain_cells card
        WHERE card.delivery_id = c.delivery_id AND card.fits AND card.field_name = 'card_reference'
          AND if(length(card.f) >= 4, contains(c.f, card.f), c.f = card.f))) AS is_hidden
    FROM plain_cells c
), named AS (
    SELECT delivery_id, line_no, fits, json_group_object(coalesce(field_name, ''), if(is_hidden, token, f)) AS shown,
           json_group_object(coalesce(field_name, ''), nullif(f, '')) AS sent,
           min(token) FILTER (field_name = 'card_reference') AS card_token
    FROM cells GROUP BY delivery_id, line_no, fits
), payloads AS (
    SELECT delivery_id, line_no,
           string_agg(CASE WHEN is_hidden THEN token
                           WHEN regexp_matches(f, '[,"]') THEN '"' || replace(f, '"', '""') || '"'
                           ELSE f END, ',' ORDER BY n) AS raw_payload
    FROM cells GROUP BY ALL
), checked AS (
    SELECT *, sent ->> 'transaction_reference' AS transaction_reference,
           coalesce([c FOR c IN ['transaction_date', 'clearing_date']
                     IF (sent ->> c) IS DISTINCT FROM try_cast(sent ->> c AS DATE)::VARCHAR][1],
                    if(NOT regexp_full_match(sent ->> 'settlement_amount', '-?\d{1,14}(\.\d{1,4}0*)?'),
                       'settlement_amount', NULL)) AS ill_formed,
           [c FOR c IN ['transaction_reference', 'transaction_date', 'clearing_date', 'network', 'card_reference',
                        'masked_pan', 'presentment', 'settlement_currency', 'settlement_amount']
            IF (sent ->> c) IS NULL][1] AS absent
    FROM named JOIN payloads USING (delivery_id, line_no)
)
SELECT *, min(line_no) FILTER (fits AND ill_formed IS NULL AND absent IS NULL)
              OVER (PARTITION BY delivery_id, transaction_reference) AS landing_line
FROM checked
