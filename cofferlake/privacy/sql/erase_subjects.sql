WITH subjects AS (SELECT customer_id FROM customers EXCEPT SELECT customer_id FROM current_customers)
SELECT DISTINCT customer_id, token,
       token IN (SELECT token FROM identifier_sightings ANTI JOIN subjects USING (customer_id)
                 WHERE customer_id IS NOT NULL) AS is_shared
FROM identifier_sightings JOIN subjects USING (customer_id)
