SELECT * FROM (SELECT customer_id, generate_subscripts(addresses, 1)::INT AS address_no,
       unnest(addresses, recursive := true)
               FROM current_customers)
WHERE address_type_code = 'residential' AND valid_from_date IS NOT NULL
