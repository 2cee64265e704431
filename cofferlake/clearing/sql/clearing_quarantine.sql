SELECT delivery_id, line_no, why[1] AS reason, why[2] AS column_name, why[3] AS offending_value, raw_payload
FROM (SELECT *, CASE WHEN NOT fits THEN ['wrong field count', '*']
                     WHEN ill_formed IS NOT NULL
                         THEN ['value does not parse as its declared type', ill_formed, shown ->> ill_formed]
                     WHEN outcome = 'breaking_drift' THEN ['breaking drift', '*']
                     WHEN transaction_reference IS NULL THEN ['primary key is null', 'transaction_reference']
                     WHEN landing_line < line_no THEN ['primary key is duplicated within the batch',
                     'transaction_reference']
                     WHEN absent IS NOT NULL THEN ['null in a non-nullable column', absent] END AS why
      FROM judged_details JOIN delivery_outcomes USING (delivery_id) WHERE outcome IN ('landed', 'breaking_drift'))
WHERE why IS NOT NULL
