SELECT settlement_date, file_sequence, fields[2] AS network, fields[3] AS settlement_currency, revision,
       try_cast(fields[4] AS BIGINT) AS record_count, try_cast(fields[5] AS DECIMAL(18, 4)) AS file_total_amount
FROM clearing_records JOIN delivery_outcomes USING (delivery_id)
WHERE outcome = 'landed' AND fields[1] = 'T' AND len(fields) = 5 AND NOT list_contains(fields, '')
  AND regexp_full_match(fields[4], '-?\d{1,18}') AND regexp_full_match(fields[5], '-?\d{1,14}(\.\d{1,4}0*)?')
QUALIFY row_number() OVER (PARTITION BY delivery_id, fields[2], fields[3] ORDER BY line_no) = 1
