SELECT * FROM current_loan_applications
WHERE loan_id IS NOT NULL AND disbursed_date IS NOT NULL AND principal_amount IS NOT NULL
