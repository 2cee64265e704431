WITH bands(band_kind, band, edge, next_edge) AS (VALUES
    ('age', 'under 18', 0, 18), ('age', '18-24', 18, 25), ('age', '25-34', 25, 35), ('age', '35-44', 35, 45),
    ('age', '45-54', 45, 55), ('age', '55-64', 55, 65), ('age', '65+', 65, NULL),
    ('tenure', 'under 1 year', 0, 1), ('tenure', '1-2 years', 1, 2), ('tenure', '2-5 years', 2, 5),
    ('tenure', '5+ years', 5, NULL)
), starts AS (
    SELECT customer_id, unnest(['age', 'tenure']) AS band_kind,
           unnest([arg_max(date_of_birth, updated_at), arg_max(signup_date, updated_at)]) AS start_date
    FROM observed_customers WHERE NOT is_deleted GROUP BY customer_id
)
SELECT customer_id, band_kind, band, (start_date + to_years(edge))::DATE AS valid_from_date,
       coalesce((start_date + to_years(next_edge))::DATE, DATE '9999-12-31') AS valid_to_date
FROM starts JOIN bands USING (band_kind)
