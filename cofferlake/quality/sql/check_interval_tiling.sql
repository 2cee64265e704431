SELECT customer_id, address_no,
       CASE WHEN valid_from_date >= ends THEN 'empty'
            WHEN valid_from_date < lag(ends) OVER w THEN 'overlap'
            WHEN valid_from_date > lag(ends) OVER w THEN 'gap'
            WHEN lead(ends) OVER w IS NULL AND valid_to_date IS NOT NULL THEN 'closed_last'
            WHEN place = lag(place) OVER w THEN 'same_value' END AS problem
FROM (SELECT *, coalesce(valid_to_date + 1, 'infinity') AS ends,
    to_json([address_line_1, postal_code])::VARCHAR AS place
      FROM residential_addresses)
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from_date, address_no)
QUALIFY problem IS NOT NULL
