SELECT loan_application_id, installment_no, loan_id, due.due_date, due.due_amount, due.paid_amount, due.paid_at,
       timezone('UTC', due.due_date + TIME '23:59:59') AS instant,
       customer_id AS customer, loan_product_code AS loan_product, currency_code AS currency
FROM current_loan_applications, unnest(installments) WITH ORDINALITY listed(due, installment_no)
