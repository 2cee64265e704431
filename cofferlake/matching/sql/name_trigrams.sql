WITH every_name AS (
    SELECT full_name AS name FROM current_customers
    UNION SELECT counterparty_name FROM current_payments
    UNION SELECT name FROM sanctions_names
), padded AS (
    SELECT name, '  ' || translate(trim(regexp_replace(upper(strip_accents(name)), '\s+', ' ', 'g'), ' '), 'АСЕОР',
           'ACEOP') || ' ' AS form
    FROM every_name
)
SELECT name, len(grams) AS size, unnest(grams) AS gram
FROM (SELECT name, list_distinct([substr(form, i, 3) FOR i IN range(1, length(form) - 1)]) AS grams FROM padded
    WHERE form <> '   ')
