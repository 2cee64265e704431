SELECT *, if(try_cast(sent ->> 'digits' AS DECIMAL(18, 8)) = try_cast(sent ->> 'digits' AS DECIMAL(38, 28)),
             try_cast(sent ->> 'digits' AS DECIMAL(18, 8)), NULL) AS rate
FROM (SELECT * EXCLUDE (rates), unnest(json_keys(rates)) AS quote_currency, unnest(rates -> '$.*') AS sent,
             generate_subscripts(json_keys(rates), 1) AS entry_no
      FROM quoted_days)
