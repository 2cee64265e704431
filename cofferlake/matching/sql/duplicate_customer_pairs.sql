WITH profiles AS (
    SELECT *, list_distinct([substr(form, i, 3) FOR i IN range(1, length(form) - 1)]) AS grams
    FROM (SELECT *, '  ' || lower(regexp_replace(full_name, '^[[:space:]]+|[[:space:]]+$', '', 'g')) || ' ' AS form
        FROM current_customers)
)
SELECT a.customer_id, b.customer_id AS duplicate_id,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM profiles a JOIN profiles b USING (date_of_birth, residence_country_code)
WHERE a.customer_id < b.customer_id AND similarity >= 0.55
