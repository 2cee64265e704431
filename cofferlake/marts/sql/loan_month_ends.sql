SELECT b.*, date_trunc('month', balance_date)::DATE AS "month", date_trunc('month', disbursed_date)::DATE AS vintage,
       loan_product_code, nominal_annual_rate
FROM loan_balance_daily b JOIN loan_book USING (loan_application_id) WHERE balance_date = last_day(balance_date)
