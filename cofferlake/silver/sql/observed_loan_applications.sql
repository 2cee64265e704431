SELECT DISTINCT ON (loan_application_id, updated_at) * FROM loan_applications ORDER BY batch_id
