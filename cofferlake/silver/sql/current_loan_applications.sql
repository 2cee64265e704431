SELECT * FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY loan_application_id ORDER BY updated_at DESC, batch_id) = 1 AND NOT is_deleted
