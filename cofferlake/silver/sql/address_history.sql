WITH listed AS (
    SELECT customer_id, n, valid_from AS opens, valid_to AS closes,
           generate_subscripts(addresses, 1) AS place, unnest(addresses) AS element
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) AS n FROM observed_customers)
    JOIN customer_history USING (customer_id, updated_at)
), elements AS (
    SELECT *, (row_number() OVER (
        PARTITION BY customer_id, n, element.address_type_code, element.valid_from_date ORDER BY place
    ))::INT AS occurrence
    FROM listed
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY customer_id, occurrence, element ORDER BY n) AS run FROM elements
)
SELECT customer_id, element.address_type_code, element.valid_from_date, occurrence,
       min(opens) AS valid_from, max(closes) AS valid_to, year(max(closes)) = 9999 AS is_current,
       min(token) AS address_line_1, element.country_code, element.valid_to_date,
       left(element.postal_code, 2) AS postal_district
FROM runs LEFT JOIN value_tokens ON raw_value = element.address_line_1
GROUP BY customer_id, occurrence, element, run
