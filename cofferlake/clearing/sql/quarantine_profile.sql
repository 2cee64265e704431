SELECT if(outcome = 'landed', 'registered', 'failed') AS batch_status,
       CASE reason WHEN 'breaking drift' THEN 'whole file, breaking drift'
                   WHEN 'null in a non-nullable column' THEN 'missing required field'
                   WHEN 'value does not parse as its declared type'
                       THEN if(column_name LIKE '%date', 'invalid date', 'unparseable amount')
                   ELSE reason END AS "mode",
       count(*) AS records, count(DISTINCT delivery_id) AS deliveries
FROM clearing_quarantine JOIN delivery_outcomes USING (delivery_id) GROUP BY ALL
