WITH bands AS (
    SELECT customer_id, min(band) FILTER (band_kind = 'age') AS age_band,
           min(band) FILTER (band_kind = 'tenure') AS tenure_band
    FROM customer_bands WHERE valid_from_date <= DATE '2026-09-18' AND DATE '2026-09-18' < valid_to_date GROUP BY ALL
), homes AS (
    SELECT DISTINCT ON (customer_id) * FROM residential_addresses
    WHERE DATE '2026-09-18' BETWEEN valid_from_date AND coalesce(valid_to_date, DATE '9999-12-31')
    ORDER BY valid_from_date DESC, address_no DESC
)
SELECT customer_id, DATE '2026-09-18' AS snapshot_date, age_band, tenure_band, residence_country_code,
       left(postal_code, 2) AS postal_district, country_code AS address_country_code
FROM current_customers LEFT JOIN bands USING (customer_id) LEFT JOIN homes USING (customer_id)
