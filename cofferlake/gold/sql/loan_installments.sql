SELECT loan_application_id, unnest(installments, recursive := true) FROM loan_book
