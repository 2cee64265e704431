WITH files AS (
    SELECT delivery_id, min(received_at) AS arrived_at, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM clearing_lines GROUP BY ALL
), parsed AS (
    SELECT delivery_id, list(fields ORDER BY line_no) AS records, list(fields[1] ORDER BY line_no) AS kinds
    FROM clearing_records GROUP BY ALL
)
SELECT delivery_id, arrived_at, sha256(content) AS checksum, records[2] AS field_names,
       row_number() OVER (ORDER BY arrived_at, delivery_id) AS arrival,
       if(regexp_full_match(records[1][3], '\d{4}-\d\d-\d\d'), try_cast(records[1][3] AS DATE),
       NULL) AS settlement_date,
       if(regexp_full_match(records[1][4], '-?\d+'), try_cast(records[1][4] AS INT), NULL) AS file_sequence,
       if(regexp_full_match(records[1][5], '-?\d+'), try_cast(records[1][5] AS INT), NULL) AS revision,
       CASE WHEN contains(content, chr(65533)) THEN 'encoding'
            WHEN kinds[1] IS DISTINCT FROM 'H' THEN 'no_header'
            WHEN len(kinds) < 3 OR kinds[2] <> 'record_type' THEN 'no_column_line'
            WHEN kinds[-1] <> 'Z' OR len(records[-1]) <> 2 THEN 'no_end'
            WHEN NOT list_has_all(['D', 'T'], kinds[3:-2]) THEN 'unknown_record'
            WHEN records[-1][2] <> len([k FOR k IN kinds IF k = 'D'])::VARCHAR THEN 'count'
            WHEN settlement_date IS NULL OR file_sequence IS NULL OR revision IS NULL OR records[1][2] = ''
                 OR try_cast(records[1][6] AS TIMESTAMPTZ) IS NULL
                 OR NOT regexp_full_match(records[1][6], '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)') THEN 'bad_header'
       END AS fault,
       if(arrived_at::DATE >= DATE '2026-09-03', 2, 1) AS contract_version,
       ['record_type', 'transaction_reference', 'transaction_date', 'clearing_date', 'network', 'card_reference',
        'masked_pan', 'merchant_category_code', 'merchant_name', 'presentment', 'settlement_currency',
        'settlement_amount'] AS first_layout,
       [f FOR f IN first_layout IF f <> 'merchant_name'] AS second_layout
FROM files LEFT JOIN parsed USING (delivery_id)
