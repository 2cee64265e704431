SELECT transaction_id, h.customer_id, booked_at::DATE AS booking_date, valid_from_date, country_code,
       left(postal_code, 2) AS postal_district
FROM current_transactions LEFT JOIN primary_holders h USING (account_id)
LEFT JOIN residential_addresses a ON a.customer_id = h.customer_id
    AND booked_at::DATE BETWEEN valid_from_date AND coalesce(valid_to_date, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from_date DESC, address_no DESC) = 1
