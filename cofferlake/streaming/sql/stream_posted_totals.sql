SELECT account_id, currency_code, count(*) AS transactions, sum(greatest(signed_amount, 0)) AS money_in,
       sum(greatest(-signed_amount, 0)) AS money_out, sum(signed_amount) AS net_amount
FROM posted_movements WHERE source_entity_code = 'transaction' GROUP BY ALL
