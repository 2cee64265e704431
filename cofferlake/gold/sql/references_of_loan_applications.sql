SELECT loan_application_id, applied_at, decided_at, loan_application_status_code, requested_amount, approved_amount,
       loan_id, applied_at AS instant, customer_id AS customer, loan_product_code AS loan_product,
       currency_code AS currency
FROM current_loan_applications
