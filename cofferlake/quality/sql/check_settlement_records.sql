SELECT settlement_date, file_sequence, network, settlement_currency, coalesce(n, 0) AS line_count,
       coalesce(record_count, 0) AS trailer_count, coalesce(amount, 0) AS line_amount,
       coalesce(file_total_amount, 0)::DECIMAL(38, 4) AS trailer_amount, coalesce(late, 0) AS wrong_lag_lines
FROM (SELECT settlement_date, file_sequence, network, settlement_currency, count(*) AS n,
    sum(settlement_amount) AS amount,
             count(*) FILTER (settlement_date <> clearing_date + 1) AS late FROM silver_card_settlements GROUP BY ALL)
FULL JOIN silver_settlement_totals USING (settlement_date, file_sequence, network, settlement_currency)
WHERE line_count <> trailer_count OR line_amount <> trailer_amount OR wrong_lag_lines > 0
