SELECT age_band, tenure_band, residence_country_code, postal_district, address_country_code,
       count(*) AS customers, count(*) < 5 AS is_at_risk
FROM export_gold_snapshot GROUP BY ALL
