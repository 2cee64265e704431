SELECT s.*, a.date_of_birth = b.date_of_birth AS same_birth_date,
       a.residence_country_code = b.residence_country_code AS same_country
FROM customer_similarities s JOIN current_customers a USING (customer_id) JOIN current_customers b
    ON b.customer_id = duplicate_id
WHERE similarity >= 0.55
